WITH cities AS (
    SELECT location, list(remote_option) AS modes
    FROM posting_archive WHERE location IN ('Ho Chi Minh', 'Ha Noi', 'Da Nang') GROUP BY location
)
SELECT
    location, remote_option, len(list_filter(modes, lambda m: m = remote_option)) AS postings,
    postings / len(modes) AS ratio, ratio * 100 AS ratio_pct
FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(modes))) FROM cities)) AS remote_option FROM cities)
