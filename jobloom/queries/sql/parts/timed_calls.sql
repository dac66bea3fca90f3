WITH parsed AS (
    SELECT *, try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') AS moment FROM emergency_calls
)
SELECT
    * EXCLUDE (moment), string_split(title, ':')[1] AS reason,
    CASE WHEN year(moment) > 0 AND strftime(moment, '%Y-%m-%d %H:%M:%S') = time_stamp THEN moment END AS called_at,
    called_at::DATE AS call_date, hour(called_at)::INT AS hour, month(called_at)::INT AS month,
    strftime(called_at, '%a') AS day_of_week
FROM parsed
