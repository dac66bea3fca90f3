-- uses: raw_slugs, stated_work_mode
SELECT
    row_id,
    CASE
        WHEN stated IS NOT NULL THEN stated
        WHEN contains(job_title || ' ' || job_description, 'hybrid') THEN 'hybrid'
        WHEN regexp_matches(job_title || ' ' || job_description, 'remote|wfh|work from home') THEN 'remote'
        ELSE 'unknown'
    END AS remote_option
FROM raw_slugs JOIN stated_work_mode USING (row_id)
