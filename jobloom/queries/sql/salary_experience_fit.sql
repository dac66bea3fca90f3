WITH points AS (
    SELECT
        x, y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS rx,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS ry
    FROM (SELECT experience_years AS x, salary_avg / 1e6 AS y FROM posting_archive)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    count(*) AS postings,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r2,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(ry, rx) END AS spearman
FROM points
