WITH counts AS (
    SELECT field, coalesce(label, 'Missing') AS category, count(*) AS postings
    FROM posting_archive UNPIVOT INCLUDE NULLS (label FOR field IN (source, location, level, job_title_group,
        company_type))
    WHERE field <> 'source' OR label IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY field ORDER BY postings DESC, category)::INT AS position
FROM counts
QUALIFY coalesce(position <= CASE field WHEN 'location' THEN 10 WHEN 'job_title_group' THEN 12 END, true)
