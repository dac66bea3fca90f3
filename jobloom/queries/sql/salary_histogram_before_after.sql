-- uses: salary_amounts, clean_postings
WITH amounts AS (
    SELECT 'before' AS stage, list_avg([amount_min, amount_max]) AS x FROM salary_amounts WHERE x IS NOT NULL
    UNION ALL SELECT 'after', salary_avg FROM clean_postings WHERE salary_avg IS NOT NULL
), bounds AS (
    SELECT stage, min(x) - (min(x) = max(x))::INT / 2 AS low, max(x) + (min(x) = max(x))::INT / 2 AS high FROM amounts
    GROUP BY stage
), counts AS (
    SELECT stage, least(floor(30 * (x - low) / (high - low)), 29)::INT AS bin, count(*) AS n
    FROM amounts JOIN bounds USING (stage) GROUP BY ALL
)
SELECT
    stage, bin, low + (high - low) * bin / 30 AS bin_from, low + (high - low) * (bin + 1) / 30 AS bin_to,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(30))::INT AS bin FROM bounds) LEFT JOIN counts USING (stage, bin)
