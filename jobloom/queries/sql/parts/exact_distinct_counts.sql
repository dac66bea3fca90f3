-- The figures that approx_distinct_counts estimates.
-- uses: text_keys, posting_origin
SELECT
    grouping(source) = 1 AS is_total, source, count(*) AS raw_rows,
    count(DISTINCT nullif(company_key, '')) AS companies,
    count(DISTINCT nullif(title_key, '')) AS titles,
    count(DISTINCT job_description) AS descriptions
FROM text_keys JOIN posting_origin USING (row_id) GROUP BY ROLLUP (source)
