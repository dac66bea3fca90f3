-- uses: featured_postings
WITH both_known AS (
    SELECT job_title_group, main_framework FROM featured_postings
    WHERE job_title_group IS NOT NULL AND main_framework IS NOT NULL
), flows AS (
    SELECT
        job_title_group, main_framework, count(*) AS postings,
        row_number() OVER (ORDER BY count(*) DESC, job_title_group, main_framework) AS place
    FROM both_known
    WHERE job_title_group IN (SELECT job_title_group FROM both_known GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 6)
        AND main_framework IN (SELECT main_framework FROM both_known GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8)
    GROUP BY job_title_group, main_framework
), appearances AS (
    SELECT *, min(place) OVER (PARTITION BY job_title_group) AS role_place,
        min(place) OVER (PARTITION BY main_framework) AS framework_place
    FROM flows
)
SELECT
    job_title_group, main_framework, postings,
    (dense_rank() OVER (ORDER BY role_place) - 1)::INT AS source_node,
    (dense_rank() OVER (ORDER BY framework_place) - 1 + count(DISTINCT job_title_group) OVER ())::INT AS target_node
FROM appearances
