-- uses: cleaned_with_keys
SELECT
    job_title_group, level, count(*) AS postings, count(salary_avg) AS salaried,
    count(DISTINCT nullif(company_key, '')) AS companies, median(salary_avg) AS median_salary
FROM cleaned_with_keys GROUP BY ALL
