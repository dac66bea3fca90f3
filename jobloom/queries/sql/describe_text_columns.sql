WITH counts AS (
    SELECT column_name, cell, count(cell) AS n
    FROM (SELECT * EXCLUDE (row_id, file_name) FROM raw_postings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name, sum(n)::BIGINT AS non_null, count(cell) AS distinct_values,
    first(cell ORDER BY n DESC, cell) AS top_value, nullif(max(n), 0) AS top_count
FROM counts GROUP BY column_name
