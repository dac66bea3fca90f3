-- uses: featured_postings
SELECT
    job_title_group, count(*) AS postings,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN pow(corr(y, x), 2) END AS r2
FROM (SELECT job_title_group, experience_years AS x, skills_count AS y FROM featured_postings)
WHERE x IS NOT NULL AND job_title_group IS NOT NULL
GROUP BY job_title_group ORDER BY postings DESC, job_title_group LIMIT 6
