-- uses: identities, raw_tidied
WITH scored AS (
    SELECT
        source, title_key, company_key, primary_city, row_id,
        4 * has_salary + 2 * (i.posted_date IS NOT NULL)::INT + (i.deadline IS NOT NULL)::INT
            + (company_industry IS NOT NULL)::INT + (tech_stack IS NOT NULL)::INT
                + 2 * (i.job_description IS NOT NULL)::INT
            + least(coalesce(length(i.job_description), 0), 5000) / 5000 AS quality,
        salary_avg
    FROM identities i JOIN raw_tidied USING (row_id)
)
SELECT *, count(*) OVER (PARTITION BY source, title_key, company_key, primary_city) AS copies
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY source, title_key, company_key, primary_city ORDER BY quality DESC, salary_avg DESC NULLS LAST, row_id
) = 1
