-- uses: raw_slugs, raw_tidied, fired_role_rules
SELECT
    row_id,
    CASE WHEN t.job_title IS NOT NULL THEN coalesce(label, 'Other IT Roles') END AS job_title_group,
    list_filter(
        ['python', 'java', 'typescript', 'php', 'go', 'kotlin', 'swift', 'sql'],
        lambda hint: contains(s.job_title, hint)
    )[1] AS primary_language_hint
FROM raw_slugs s JOIN raw_tidied t USING (row_id) LEFT JOIN (FROM fired_role_rules WHERE decides) USING (row_id)
