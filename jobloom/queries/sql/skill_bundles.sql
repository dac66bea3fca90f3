-- Grows each posting's frequent sets one skill at a time.
-- uses: skill_matches
WITH RECURSIVE grown AS (
    SELECT job_id, [skill] AS members FROM skill_matches
    UNION ALL
    SELECT job_id, larger
    FROM (SELECT job_id, list_append(members, skill) AS larger FROM grown JOIN skill_matches USING (job_id)
        WHERE skill > members[-1])
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(5, (SELECT count(*) FROM posting_archive) / 100)
), frequent AS (
    SELECT members, count(*) AS postings FROM grown WHERE len(members) > 1 GROUP BY members
)
SELECT
    array_to_string(members, ', ') AS skills, len(members)::INT AS set_size, postings,
    postings / (SELECT count(*) FROM posting_archive) AS support,
    NOT EXISTS (SELECT 1 FROM frequent o
        WHERE len(o.members) > len(f.members) AND list_has_all(o.members, f.members)) AS is_maximal
FROM frequent f
