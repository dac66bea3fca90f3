-- uses: featured_postings
SELECT
    level, count(*) AS postings,
    count(*) FILTER (location = 'Ho Chi Minh') AS in_ho_chi_minh, count(*) FILTER (location = 'Ha Noi') AS in_ha_noi,
    avg(experience_years) AS avg_experience, avg(skills_count) AS avg_skills, median(salary_avg) AS median_salary
FROM featured_postings GROUP BY level
