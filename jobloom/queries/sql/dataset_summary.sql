WITH cells AS (
    SELECT
        column_name, cell,
        CASE WHEN column_name IN ('experience_years', 'salary_min', 'salary_max',
            'salary_avg') THEN cell::DOUBLE END AS x
    FROM (SELECT COLUMNS(*)::VARCHAR FROM posting_archive) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name, count(*) AS row_count, count(*) - count(cell) AS missing, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM cells GROUP BY column_name
