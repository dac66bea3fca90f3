-- uses: raw_tidied, salary_amounts
WITH ranges AS (
    SELECT
        row_id, t.currency AS stated,
        CASE a.currency WHEN 'USD' THEN 25000 WHEN 'VND' THEN 1 END AS rate,
        CASE WHEN rate IS NULL THEN amount_min ELSE least(amount_min, amount_max) END AS low,
        CASE WHEN rate IS NULL THEN amount_max ELSE greatest(amount_min, amount_max) END AS high,
        rate IS NOT NULL AND (amount_min IS NULL) <> (amount_max IS NULL) AS lone,
        (low * rate + high * rate) / 2 AS mean
    FROM salary_amounts a JOIN raw_tidied t USING (row_id)
), plausible AS (
    SELECT * FROM ranges WHERE mean IS NULL OR mean BETWEEN 1e6 AND 5e8
)
SELECT
    row_id, low * rate AS salary_min, high * rate AS salary_max, mean AS salary_avg,
    CASE WHEN mean IS NOT NULL THEN 'VND' END AS salary_currency,
    (mean IS NOT NULL)::INT AS has_salary,
    CASE
        WHEN mean < 15e6 THEN '<15M' WHEN mean < 30e6 THEN '15M-30M' WHEN mean < 50e6 THEN '30M-50M'
            WHEN mean >= 50e6 THEN '>=50M'
    END AS salary_band,
    coalesce(lone, false)::INT AS salary_is_estimated,
    low AS salary_min_original, high AS salary_max_original, stated AS currency_original
FROM (SELECT row_id FROM raw_postings) LEFT JOIN plausible USING (row_id)
