-- uses: timed_calls
WITH usable AS (SELECT * FROM timed_calls WHERE reason IS NOT NULL AND called_at IS NOT NULL)
SELECT 'day_of_week' AS unit, (isodow(called_at) - 1)::INT AS period_no, reason, day_of_week AS period,
    count(*) AS calls
FROM usable GROUP BY ALL
UNION ALL
SELECT 'month', month, reason, month::VARCHAR, count(*) FROM usable GROUP BY ALL
