-- uses: search_texts, skill_tokens
WITH occurrences AS MATERIALIZED (
    SELECT job_id, skill, string_split(' ' || searched || ' ', skill) AS around
    FROM search_texts JOIN skill_terms ON contains(searched, skill)
), named AS (
    SELECT job_id, skill, true AS found
    FROM occurrences
    WHERE list_bool_or(list_transform(
        range(1, len(around)),
        lambda i: NOT regexp_matches(right(skill || around[i], 1) || left(around[i + 1] || skill, 1), '[a-z0-9]')
    ))
), listed AS (
    SELECT job_id, skill, min([field_no, place]) AS first_place FROM skill_tokens JOIN skill_terms ON token = skill
    GROUP BY ALL
)
SELECT
    job_id, skill, coalesce(found, false) AS in_text,
    row_number() OVER (
        PARTITION BY job_id ORDER BY CASE WHEN found THEN [0, -length(skill)] ELSE first_place END, skill
    )::INT AS position
FROM named FULL JOIN listed USING (job_id, skill)
