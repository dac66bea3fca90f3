-- uses: identities, dedup_best_row, near_duplicate_drop, posting_ids
WITH traced AS (
    SELECT i.row_id, b.row_id AS winner, coalesce(d.duplicate_of, b.row_id) AS survivor
    FROM identities i
        JOIN dedup_best_row b ON [i.source, i.title_key, i.company_key, i.primary_city]
            IS NOT DISTINCT FROM [b.source, b.title_key, b.company_key, b.primary_city]
        JOIN near_duplicate_drop d ON d.row_id = b.row_id
), identified AS (
    SELECT t.*, job_id, min(survivor) OVER same_id AS kept_row_id, count(*) OVER same_id AS records
    FROM traced t JOIN posting_ids p ON p.row_id = survivor
    WINDOW same_id AS (PARTITION BY job_id)
)
SELECT
    row_id, file_name,
    CASE
        WHEN row_id = kept_row_id THEN 'kept'
        WHEN row_id != winner THEN 'exact_duplicate'
        WHEN row_id != survivor THEN 'near_duplicate'
        ELSE 'same_id'
    END AS outcome,
    kept_row_id, job_id, records
FROM identified JOIN raw_postings USING (row_id)
