-- uses: posting_origin, posting_dates, clean_postings
WITH delivered AS (
    SELECT
        grouping(source) = 1 AS is_total, source, count(DISTINCT file_name) AS files, count(*) AS raw_rows,
        min(d.posted_date) AS first_posted, max(d.posted_date) AS last_posted
    FROM raw_postings JOIN posting_origin USING (row_id) JOIN posting_dates d USING (row_id)
    GROUP BY ROLLUP (source)
), filled AS (
    SELECT DISTINCT source, field
    FROM (UNPIVOT raw_postings ON COLUMNS(* EXCLUDE (row_id, file_name)) INTO NAME field VALUE cell)
        JOIN posting_origin USING (row_id)
    WHERE cell <> ''
)
SELECT
    is_total, source, files, raw_rows,
    (SELECT count(DISTINCT field) FROM filled f
        WHERE is_total OR f.source IS NOT DISTINCT FROM d.source)::INT AS columns_used,
    first_posted, last_posted,
    (SELECT count(*) FROM clean_postings c WHERE is_total OR c.source IS NOT DISTINCT FROM d.source) AS clean_rows,
    (SELECT count(salary_avg) FROM clean_postings c
        WHERE is_total OR c.source IS NOT DISTINCT FROM d.source) AS salaried_rows
FROM delivered d
