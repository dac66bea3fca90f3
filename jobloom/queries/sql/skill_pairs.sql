-- uses: skill_matches
WITH counted AS (SELECT job_id, skill, count(*) OVER (PARTITION BY skill) AS n FROM skill_matches)
SELECT
    a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings, a.n AS postings_a, b.n AS postings_b,
    count(*) * (SELECT count(*) FROM posting_archive) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
