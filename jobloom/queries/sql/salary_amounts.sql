-- uses: raw_tidied, posting_origin
WITH texts AS (
    SELECT row_id, unnest([1, 2]) AS side, unnest([salary_min, salary_max]) AS written FROM raw_tidied
), numbers AS (
    SELECT
        row_id, side,
        regexp_replace(replace(replace(regexp_replace(upper(written), '[, ]', '', 'g'), 'VND', ''), 'USD', ''),
            'TRIEU|TRIỆU', 'M', 'g') AS bare,
        try_cast(regexp_extract(bare, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS first_number,
        CASE
            WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]+)?M') THEN first_number * 1e6
            WHEN regexp_full_match(bare, '[0-9]+(\.[0-9]+)?K') THEN first_number * 1e3
            WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(E[+-]?[0-9]+)?') THEN try_cast(bare AS DOUBLE)
            ELSE first_number
        END AS amount
    FROM texts
), amounts AS (
    SELECT
        row_id,
        max(amount) FILTER (side = 1 AND isfinite(amount)) AS low,
        max(amount) FILTER (side = 2 AND isfinite(amount)) AS high,
        max(abs(amount)) FILTER (isfinite(amount)) AS largest
    FROM numbers GROUP BY row_id
), priced AS (
    SELECT
        row_id, low, high,
        CASE
            WHEN upper(currency) IN ('VND', 'USD') THEN upper(currency)
            WHEN largest IS NULL THEN NULL
            WHEN largest <= 10000 THEN 'USD'
            WHEN largest >= 1000000 THEN 'VND'
            WHEN source = 'boarda' THEN 'USD'
            WHEN source IN ('boardb', 'boardc') THEN 'VND'
        END AS unit
    FROM amounts JOIN raw_tidied USING (row_id) JOIN posting_origin USING (row_id)
)
SELECT
    row_id,
    CASE WHEN unit = 'VND' AND low >= 1e9 THEN low / pow(1e6, floor((log10(low) - 3) / 6)) ELSE low END AS amount_min,
    CASE WHEN unit = 'VND' AND high >= 1e9 THEN high / pow(1e6,
        floor((log10(high) - 3) / 6)) ELSE high END AS amount_max,
    unit AS currency
FROM priced
