-- uses: skill_matches
WITH paid AS (
    SELECT job_id, salary_avg, salary_avg / median(salary_avg) OVER (PARTITION BY level) AS ratio
    FROM posting_archive WHERE salary_avg IS NOT NULL
)
SELECT skill, count(*) AS salaried, median(salary_avg) AS median_salary, median(ratio) AS median_ratio
FROM paid JOIN skill_matches USING (job_id) GROUP BY skill HAVING count(*) >= 10
