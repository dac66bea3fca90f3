-- uses: dedup_best_row, text_keys
SELECT source, b.title_key, b.company_key, primary_city, row_id, job_title, quality, salary_avg, copies
FROM dedup_best_row b JOIN text_keys USING (row_id)
