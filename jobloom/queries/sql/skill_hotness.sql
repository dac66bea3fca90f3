-- uses: top_skills, skill_matches
SELECT
    skill, count(*) AS frequency, avg(experience_years) AS avg_experience,
    count(*) FILTER (strftime(posted_date, '%Y-%m') = '2026-03')
        - count(*) FILTER (strftime(posted_date, '%Y-%m') = '2026-02') AS growth,
    abs(growth) * 8 + 80 AS bubble_size
FROM skill_matches JOIN posting_archive USING (job_id)
WHERE skill IN (SELECT skill FROM top_skills)
GROUP BY skill
