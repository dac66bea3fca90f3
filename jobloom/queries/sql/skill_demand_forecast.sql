-- uses: skill_monthly_demand
WITH points AS (
    SELECT skill, share, first_day, date_diff('month', min(first_day) OVER (), first_day) AS x
    FROM (SELECT *, (month || '-01')::DATE AS first_day FROM skill_monthly_demand)
)
SELECT
    skill, count(*)::INT AS months,
    CASE WHEN count(*) > 1 THEN regr_slope(share, x) END AS slope,
    CASE WHEN count(*) > 1 THEN regr_intercept(share, x) END AS intercept,
    strftime(max(first_day) + INTERVAL 1 MONTH, '%Y-%m') AS next_month,
    CASE WHEN count(*) > 1 THEN least(1, greatest(0, intercept + slope * (max(x) + 1))) END AS forecast_share
FROM points GROUP BY skill
