-- uses: timed_calls
SELECT
    grouping(reason) = 1 AS is_total, reason, count(*) AS calls, count(DISTINCT title) AS distinct_titles,
    count(*) - count(called_at) AS untimed_calls, min(called_at) AS first_call, max(called_at) AS last_call
FROM timed_calls GROUP BY ROLLUP (reason)
