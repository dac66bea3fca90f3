-- uses: skill_tokens, archive_plain
WITH tagged AS (
    SELECT DISTINCT job_id, token AS tag FROM skill_tokens WHERE field_no = 1
), folded AS (
    SELECT job_id, regexp_replace(unnest([job_title, job_description]), '[^a-z0-9+#./-]+', ' ', 'g') AS searched
    FROM archive_plain
), holders AS MATERIALIZED (
    SELECT * FROM folded JOIN (SELECT DISTINCT tag FROM tagged) ON contains(searched, tag)
), mentioned AS (
    SELECT DISTINCT job_id, tag
    FROM holders
    WHERE regexp_matches(searched, '(^|[^a-z0-9])' || regexp_escape(tag) || '($|[^a-z0-9])')
)
SELECT
    tag, tag IN (SELECT skill FROM skill_terms) AS is_known, count(t.job_id) AS tagged, count(m.job_id) AS mentioned,
    count(*) FILTER (t.job_id IS NULL) AS mentioned_only
FROM tagged t FULL JOIN mentioned m USING (job_id, tag)
GROUP BY tag
