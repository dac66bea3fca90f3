-- uses: identities, posting_level
SELECT row_id, source, crawl_date, job_title, company_name, primary_city, level, salary_avg, posted_date
FROM identities JOIN posting_level USING (row_id)
