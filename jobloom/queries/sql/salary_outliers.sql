WITH fences AS (
    SELECT
        level, quantile_cont(salary_avg, 0.25) AS q1, quantile_cont(salary_avg, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM posting_archive GROUP BY level
)
SELECT job_id, level, salary_avg, lower_fence, upper_fence,
    CASE WHEN salary_avg < lower_fence THEN 'low' ELSE 'high' END AS side
FROM posting_archive JOIN fences USING (level)
WHERE salary_avg NOT BETWEEN lower_fence AND upper_fence
