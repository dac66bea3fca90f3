-- Every role rule that fires on each record with a title.
-- uses: raw_slugs, raw_tidied
WITH texts AS (
    SELECT row_id, ' ' || s.job_title || '  ' || s.tech_stack || ' ' || s.job_description || ' ' AS searched
    FROM raw_slugs s JOIN raw_tidied t USING (row_id) WHERE t.job_title IS NOT NULL
), phrases AS (
    SELECT priority, label, unnest(any_of) AS phrase, true AS wanted FROM role_rules
    UNION ALL
    SELECT priority, label, unnest(none_of), false FROM role_rules
)
SELECT row_id, priority, label, priority = min(priority) OVER (PARTITION BY row_id) AS decides
FROM texts JOIN phrases ON contains(searched, phrase)
GROUP BY row_id, priority, label HAVING bool_and(wanted)
