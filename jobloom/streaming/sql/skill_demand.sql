-- uses: skill_matches
SELECT skill, strftime(posted_date, '%Y-%m') AS month, count(*) AS postings, avg(experience_years) AS avg_experience
FROM skill_matches JOIN posting_archive USING (job_id) GROUP BY ALL
