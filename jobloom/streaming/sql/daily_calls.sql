-- uses: timed_calls
SELECT call_date, reason, count(*) AS calls, count(twp) AS with_twp FROM timed_calls WHERE called_at IS NOT NULL
GROUP BY ALL
