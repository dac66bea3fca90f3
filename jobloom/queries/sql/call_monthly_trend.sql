-- uses: timed_calls
WITH months AS (
    SELECT
        month, count(*) AS calls, count(lat) AS n_lat, count(lng) AS n_lng, count(description) AS n_description,
        count(zip) AS n_zip, count(title) AS n_title, count(twp) AS n_twp, count(addr) AS n_addr, count(e) AS n_e
    FROM timed_calls WHERE called_at IS NOT NULL GROUP BY month
)
SELECT *, intercept + slope * month AS fitted
FROM (
    SELECT
        *,
        CASE WHEN count(*) OVER () > 1 THEN regr_slope(n_twp, month) OVER () END AS slope,
        CASE WHEN count(*) OVER () > 1 THEN regr_intercept(n_twp, month) OVER () END AS intercept
    FROM months
)
