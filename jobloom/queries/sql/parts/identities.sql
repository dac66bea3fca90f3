-- What each record is matched by.
-- uses: posting_origin, text_keys, posting_locations, posting_dates, salary_fields
SELECT *
FROM posting_origin JOIN text_keys USING (row_id) JOIN posting_locations USING (row_id)
    JOIN posting_dates USING (row_id) JOIN salary_fields USING (row_id)
