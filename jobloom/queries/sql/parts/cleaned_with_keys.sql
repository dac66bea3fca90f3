-- uses: identities, raw_tidied, posting_ids, near_duplicate_drop, posting_work_mode, posting_experience
-- uses: posting_level, posting_role_group, posting_company_type
SELECT
    job_id, source, crawl_date, i.job_title, job_title_group, i.company_name, primary_city AS location, primary_city,
    location_bucket, c.company_type, l.level, e.experience_years, experience_band, i.salary_min, i.salary_max,
    salary_avg, salary_currency, has_salary, location_list, is_multi_location, w.remote_option,
    t.remote_option AS remote_option_raw, t.tech_stack, t.company_type AS company_type_raw, company_type_inferred,
    t.company_industry, i.job_description, i.posted_date, i.deadline, salary_band, salary_is_estimated,
    salary_min_original, salary_max_original, currency_original, t.location AS location_raw,
    r.experience_years AS experience_raw, level_inferred, primary_language_hint, i.job_title AS job_title_raw,
    r.currency, title_key, company_key
FROM identities i JOIN raw_postings r USING (row_id) JOIN raw_tidied t USING (row_id) JOIN posting_ids USING (row_id)
    JOIN near_duplicate_drop USING (row_id) JOIN posting_work_mode w USING (row_id)
    JOIN posting_experience e USING (row_id) JOIN posting_level l USING (row_id)
    JOIN posting_role_group USING (row_id) JOIN posting_company_type c USING (row_id)
WHERE kept
QUALIFY row_id = min(row_id) OVER (PARTITION BY job_id)
