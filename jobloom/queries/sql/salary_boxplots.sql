WITH paid AS (
    SELECT level, location, salary_avg FROM posting_archive WHERE salary_avg IS NOT NULL
), samples AS (
    SELECT
        'level' AS field, level AS category,
        list_position(['Intern/Fresher', 'Junior', 'Middle', 'Senior', 'Lead', 'Manager'], level) AS place,
        list(salary_avg) AS xs
    FROM paid GROUP BY level HAVING place > 0
    UNION ALL
    SELECT 'location', location, row_number() OVER (ORDER BY count(*) DESC, location) AS place, list(salary_avg)
    FROM paid WHERE location IS NOT NULL GROUP BY location QUALIFY place <= 5
), quartiles AS (
    SELECT *, list_aggregate(xs, 'quantile_cont', 0.25) AS low, list_aggregate(xs, 'quantile_cont', 0.75) AS high
    FROM samples
)
SELECT
    field, category, place::INT AS position, len(xs) AS postings, least(list_min(usual), low) / 1e6 AS whisker_low,
    low / 1e6 AS q1, list_median(xs) / 1e6 AS median, high / 1e6 AS q3,
    greatest(list_max(usual), high) / 1e6 AS whisker_high, len(xs) - len(usual) AS outliers
FROM (SELECT *, list_filter(xs, lambda x: x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)) AS usual
    FROM quartiles)
