-- uses: clean_postings
(
    SELECT 'long_location_label' AS anomaly_type, job_id, job_title, location_raw || ' -> ' || location AS detail
    FROM clean_postings WHERE length(location) > 25 ORDER BY job_id LIMIT 20
) UNION ALL (
    SELECT 'unknown_level', job_id, job_title, experience_raw
    FROM clean_postings WHERE level = 'Unknown' ORDER BY job_id LIMIT 20
) UNION ALL (
    SELECT 'other_it_role', job_id, job_title, 'Review title taxonomy'
    FROM clean_postings WHERE job_title_group = 'Other IT Roles' ORDER BY job_id LIMIT 30
)
