-- uses: cleaned_with_keys
SELECT
    title_key, company_key, primary_city, list_sort(list(DISTINCT source)) AS sources,
    min(posted_date) AS first_posted, max(posted_date) AS last_posted,
    min(salary_avg) AS lowest_salary, max(salary_avg) AS highest_salary
FROM cleaned_with_keys
WHERE source IS NOT NULL AND title_key <> '' AND company_key <> ''
GROUP BY title_key, company_key, primary_city
HAVING count(DISTINCT source) > 1
