-- uses: skill_matches
SELECT
    skill, row_number() OVER (ORDER BY count(*) DESC, skill)::INT AS position, count(*) AS postings,
    count(*) / (SELECT count(*) FROM posting_archive) AS share
FROM skill_matches GROUP BY skill ORDER BY postings DESC, skill LIMIT 15
