-- uses: timed_calls
SELECT
    call_date, count(*) AS calls, count(twp) AS with_twp, count(twp) FILTER (reason = 'EMS') AS ems,
    count(twp) FILTER (reason = 'Fire') AS fire, count(twp) FILTER (reason = 'Traffic') AS traffic
FROM timed_calls WHERE called_at IS NOT NULL GROUP BY call_date
