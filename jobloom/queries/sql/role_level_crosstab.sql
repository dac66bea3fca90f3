WITH leading_roles AS (
    SELECT job_title_group FROM posting_archive WHERE job_title_group IS NOT NULL
    GROUP BY job_title_group ORDER BY count(*) DESC, job_title_group LIMIT 8
), roles AS (
    SELECT CASE WHEN job_title_group IN (FROM leading_roles) THEN job_title_group ELSE 'Other' END AS role_view,
        list(level) AS levels
    FROM posting_archive GROUP BY ALL
)
SELECT role_view, level, len(list_filter(levels, lambda l: l = level)) AS postings,
    postings / len(levels) AS share_of_role
FROM (SELECT *, unnest((SELECT list(DISTINCT level) FROM posting_archive)) AS level FROM roles)
