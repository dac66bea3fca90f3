-- uses: cleaned_with_keys, archive_plain
WITH stored AS (
    SELECT
        a.*,
        regexp_replace(p.job_title, '[^a-z0-9]+', ' ', 'g') AS title_slug,
        trim(regexp_replace(
            regexp_replace(title_slug, '\b(junior|middle|mid|senior|lead|principal|staff|intern|fresher|manager)\b',
                '', 'g'),
            ' +', ' ', 'g'
        )) AS title_key,
        trim(regexp_replace(p.company_name, '[^a-z0-9]+', ' ', 'g')) AS company_key
    FROM posting_archive a JOIN archive_plain p USING (job_id)
), versions AS (
    SELECT o.job_id AS old_id, n.job_id AS new_id FROM stored o JOIN cleaned_with_keys n ON o.job_id = n.job_id
    UNION
    SELECT o.job_id, n.job_id
    FROM stored o JOIN cleaned_with_keys n
        ON o.source IS NOT DISTINCT FROM n.source AND o.location IS NOT DISTINCT FROM n.location
        AND o.title_key = n.title_key AND o.company_key = n.company_key
)
SELECT job_id, outcome, source, job_title, job_title_group, company_name, location, company_type, level, salary_avg,
    posted_date
FROM (
    SELECT *, 'kept' AS outcome FROM posting_archive WHERE job_id NOT IN (SELECT old_id FROM versions)
    UNION ALL BY NAME
    SELECT *, CASE WHEN job_id IN (SELECT new_id FROM versions) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM cleaned_with_keys
)
