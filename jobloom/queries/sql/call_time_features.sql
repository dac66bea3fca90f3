-- uses: timed_calls
SELECT title, time_stamp, twp, zip, reason, called_at, call_date, hour, month, day_of_week FROM timed_calls
