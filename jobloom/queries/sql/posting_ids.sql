-- uses: identities
SELECT
    row_id,
    left(md5(concat(
        source, '||', title_key, '||', company_key, '||', primary_city, '||',
        coalesce(posted_date, deadline)::VARCHAR || ' 00:00:00', '||',
        salary_min_original::VARCHAR::DECIMAL(38, 1), '||', salary_max_original::VARCHAR::DECIMAL(38, 1)
    )), 16) AS job_id
FROM identities
