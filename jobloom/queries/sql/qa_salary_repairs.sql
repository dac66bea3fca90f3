-- uses: posting_origin, salary_amounts, salary_fields
SELECT
    source, count(*) AS raw_rows,
    count(coalesce(amount_min, amount_max)) AS quoted,
    count(coalesce(amount_min, amount_max)) FILTER (currency IS NULL) AS without_currency,
    count(currency) FILTER (amount_min > amount_max) AS swapped,
    count(*) FILTER (salary_is_estimated = 1) AS one_sided,
    count(coalesce(amount_min, amount_max)) FILTER (currency IS NOT NULL AND has_salary = 0) AS invalid,
    count(salary_avg) AS usable
FROM posting_origin JOIN salary_amounts USING (row_id) JOIN salary_fields USING (row_id)
GROUP BY source
