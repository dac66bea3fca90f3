-- uses: skill_tokens
WITH unknown_tokens AS (
    SELECT token, count(DISTINCT job_id) AS postings, count(DISTINCT company_name) AS companies
    FROM skill_tokens JOIN posting_archive USING (job_id)
    WHERE field_no = 1 AND token NOT IN (SELECT skill FROM skill_terms)
    GROUP BY token
)
SELECT *, EXISTS (
    SELECT 1 FROM skill_terms WHERE regexp_matches(token, '(^|[^a-z0-9])' || regexp_escape(skill) || '($|[^a-z0-9])')
) AS holds_known_skill
FROM unknown_tokens
