-- The list items of each posting's three texts, in order, with aliases applied.
-- uses: archive_plain
WITH texts AS (
    SELECT job_id, unnest([1, 2, 3]) AS field_no, unnest([tech_stack, job_title, job_description]) AS written
    FROM archive_plain
), pieces AS (
    SELECT job_id, field_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_split_to_array(written, '[,;/|]') AS parts FROM texts)
)
SELECT job_id, field_no, place, coalesce(skill, spelling) AS token
FROM (SELECT *, trim(regexp_replace(piece, '[^a-z0-9+#./-]+', ' ', 'g'), ' .-') AS spelling FROM pieces)
    LEFT JOIN skill_aliases USING (spelling)
WHERE length(token) > 1 OR token = 'r'
