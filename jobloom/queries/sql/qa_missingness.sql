-- uses: clean_postings, posting_origin
WITH raw_cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (row_id, file_name))::VARCHAR FROM raw_postings
        JOIN posting_origin USING (row_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), clean_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (location_list[1] AS location_list) FROM clean_postings))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, missing_ratio_raw, missing_ratio_clean
FROM (SELECT column_name, avg((coalesce(cell, '') = '')::INT) AS missing_ratio_raw FROM raw_cells GROUP BY ALL)
FULL JOIN (SELECT column_name, avg((coalesce(cell, '') = '')::INT) AS missing_ratio_clean FROM clean_cells GROUP BY ALL)
    USING (column_name)
