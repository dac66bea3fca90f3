-- uses: clean_postings, posting_locations, posting_work_mode, posting_level
WITH labels(field, stage, label) AS (
    SELECT 'location', 'raw', array_to_string(location_list, ' | ') FROM posting_locations
    UNION ALL SELECT 'remote_option', 'raw', remote_option FROM posting_work_mode
    UNION ALL SELECT 'level', 'raw', level FROM posting_level
    UNION ALL SELECT 'location', 'clean', location_bucket FROM clean_postings
    UNION ALL SELECT 'remote_option', 'clean', remote_option FROM clean_postings
    UNION ALL SELECT 'level', 'clean', level FROM clean_postings
    UNION ALL SELECT 'job_title_group', 'clean', job_title_group FROM clean_postings
    UNION ALL SELECT 'job_title_group', 'raw_title_top25', job_title FROM raw_postings
)
SELECT *
FROM (SELECT field, stage, coalesce(nullif(label, ''), 'Missing') AS category, count(*) AS row_count FROM labels
    GROUP BY ALL)
QUALIFY stage <> 'raw_title_top25' OR row_number() OVER (PARTITION BY stage ORDER BY row_count DESC, category) <= 25
