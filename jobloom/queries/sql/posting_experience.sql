WITH parsed AS (
    SELECT
        row_id,
        regexp_extract_all(experience_years, '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS numbers,
        CASE
            WHEN len(numbers) > 1 THEN round_even(round((list_min(numbers) + list_max(numbers)) * 5, 9), 0) / 10
            ELSE numbers[1]
        END AS amount
    FROM raw_postings
)
SELECT
    row_id, amount AS experience_years,
    CASE
        WHEN amount < 1 THEN '<1 year' WHEN amount < 3 THEN '1-2 years' WHEN amount < 5 THEN '3-4 years'
        WHEN amount <= 8 THEN '5-8 years' WHEN amount > 8 THEN '>8 years'
    END AS experience_band
FROM parsed
