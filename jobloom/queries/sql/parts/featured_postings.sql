-- uses: skill_features
SELECT * FROM posting_archive JOIN skill_features USING (job_id)
