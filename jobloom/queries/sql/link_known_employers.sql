-- uses: raw_slugs, archive_plain
WITH types AS (
    SELECT trim(regexp_replace(p.company_name, '[^a-z0-9]+', ' ', 'g')) AS employer_key, company_type, count(*) AS n
    FROM archive_plain p JOIN posting_archive USING (job_id)
    GROUP BY ALL
), directory AS (
    SELECT
        employer_key, sum(n)::BIGINT AS postings,
        first(company_type ORDER BY company_type IS NULL, n DESC, company_type) AS known_type
    FROM types
    WHERE employer_key != ''
    GROUP BY employer_key
)
SELECT row_id, company_name AS company_key, employer_key, coalesce(postings, 0) AS archive_postings, known_type
FROM raw_slugs LEFT JOIN directory ON contains(company_name, employer_key)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(employer_key) DESC, employer_key) = 1
