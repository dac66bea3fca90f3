-- uses: posting_locations, stated_work_mode
WITH labels(field, stage, written) AS (
    SELECT 'location', 'before', location FROM raw_postings
    UNION ALL SELECT 'location', 'after', array_to_string(location_list, ' | ') FROM posting_locations
    UNION ALL SELECT 'remote_option', 'before', remote_option FROM raw_postings
    UNION ALL SELECT 'remote_option', 'after', coalesce(stated, 'unknown') FROM stated_work_mode
)
SELECT *, count(*) OVER (PARTITION BY field, stage) AS distinct_labels
FROM (SELECT field, stage, coalesce(nullif(written, ''), 'Missing') AS label, count(*) AS row_count FROM labels
    GROUP BY ALL)
QUALIFY field <> 'location' OR row_number() OVER (PARTITION BY field, stage ORDER BY row_count DESC, label) <= 8
