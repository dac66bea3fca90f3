-- uses: timed_calls
PIVOT (
    SELECT day_of_week, strftime(called_at, 'm%m') AS slot, count(*) AS calls
    FROM timed_calls WHERE reason IS NOT NULL AND called_at IS NOT NULL GROUP BY ALL
)
ON slot IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING max(calls)
