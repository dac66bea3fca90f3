SELECT
    job_title_group, row_number() OVER (ORDER BY count(*) DESC, job_title_group)::INT AS position,
    count(*) AS postings, median(salary_avg) / 1e6 AS median_salary_million
FROM posting_archive WHERE salary_avg IS NOT NULL AND job_title_group IS NOT NULL
GROUP BY job_title_group HAVING count(*) >= 10 QUALIFY position <= 10
