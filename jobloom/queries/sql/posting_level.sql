-- uses: raw_slugs, raw_tidied, posting_experience
WITH hints AS (
    SELECT
        row_id, s.level AS stated, t.level IS NULL AS unstated, e.experience_years AS y,
        regexp_replace(regexp_replace(s.job_title, '\bsr ', 'senior ', 'g'), '\bjr ', 'junior ', 'g') AS title
    FROM raw_slugs s JOIN raw_tidied t USING (row_id) JOIN posting_experience e USING (row_id)
)
SELECT
    row_id,
    coalesce(
        (SELECT arg_min(label, priority) FROM level_rules WHERE contains(stated, keyword)),
        CASE
            WHEN regexp_matches(title, 'truong phong|head of') THEN 'Manager'
            WHEN regexp_matches(title, 'chuyen gia|expert')
                OR (contains(title, 'specialist') AND y IS NULL) THEN 'Senior'
        END,
        (SELECT arg_min(label, priority) FROM level_rules WHERE contains(title, keyword)),
        CASE
            WHEN y < 1 THEN 'Intern/Fresher' WHEN y < 3 THEN 'Junior' WHEN y < 5 THEN 'Middle'
            WHEN y <= 8 THEN 'Senior' WHEN y > 8 THEN 'Lead' ELSE 'Unknown'
        END
    ) AS level,
    unstated::INT AS level_inferred
FROM hints
