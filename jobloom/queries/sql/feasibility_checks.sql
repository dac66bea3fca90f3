-- uses: source_summary, raw_tidied
WITH widths AS (
    SELECT list_count(list_value(*COLUMNS(* EXCLUDE (row_id, file_name)))) AS filled FROM raw_tidied
)
SELECT 'raw_rows' AS criterion, raw_rows AS observed, raw_rows > 1000 AS passed FROM source_summary WHERE is_total
UNION ALL SELECT 'source_columns', min(columns_used), min(columns_used) >= 5 FROM source_summary WHERE NOT is_total
UNION ALL SELECT 'thin_rows', count(*), count(*) = 0 FROM widths WHERE filled < 5
UNION ALL SELECT 'clean_rows', clean_rows, clean_rows > 1000 FROM source_summary WHERE is_total
UNION ALL SELECT 'salaried_rows', salaried_rows, NULL FROM source_summary WHERE is_total
