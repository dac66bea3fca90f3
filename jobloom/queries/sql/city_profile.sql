-- uses: featured_postings
WITH segmented AS (
    SELECT *, CASE
        WHEN remote_option = 'remote' THEN 'Remote'
        WHEN location IN ('Ho Chi Minh', 'Ha Noi', 'Da Nang') THEN location ELSE 'Others'
    END AS segment
    FROM featured_postings
)
SELECT
    segment, count(*) AS postings, median(salary_avg) AS median_salary,
    count(*) FILTER (level = 'Senior') / count(*) AS senior_share,
    count(*) FILTER (company_type = 'Outsource') / count(*) AS outsource_share,
    avg(has_ai) AS ai_share, first(skill_domain ORDER BY domain_size DESC, skill_domain) AS top_domain
FROM (SELECT *, count(*) OVER (PARTITION BY segment, skill_domain) AS domain_size FROM segmented)
GROUP BY segment
