-- uses: skill_matches, search_texts
WITH gathered AS (
    SELECT
        job_id, list(skill ORDER BY position) AS skills, flatten(list(families)) AS families,
        first(skill ORDER BY language_rank, skill) FILTER (language_rank IS NOT NULL) AS main_language,
        first(skill ORDER BY framework_rank, skill) FILTER (framework_rank IS NOT NULL) AS main_framework
    FROM skill_matches JOIN skill_terms USING (skill) GROUP BY job_id
)
SELECT
    job_id, coalesce(skills, []) AS skills_extracted, len(skills_extracted)::INT AS skills_count,
    list_contains(held, 'ai')::INT AS has_ai, list_contains(held, 'python')::INT AS has_python,
    list_contains(held, 'java')::INT AS has_java, list_contains(held, 'js_ts')::INT AS has_js_ts,
    list_contains(held, 'sql')::INT AS has_sql, list_contains(held, 'cloud')::INT AS has_cloud,
    list_contains(held, 'data')::INT AS has_data, list_contains(held, 'devops')::INT AS has_devops,
    list_contains(held, 'mobile')::INT AS has_mobile, list_contains(held, 'testing')::INT AS has_testing,
    list_contains(held, 'backend')::INT AS has_backend, list_contains(held, 'frontend')::INT AS has_frontend,
    main_language, main_framework,
    regexp_matches(searched, '\b(english|ielts|toeic|toefl|cefr)\b')::INT AS requires_english,
    CASE
        WHEN has_ai + has_data > 0 THEN 'Data/AI' WHEN has_cloud + has_devops > 0 THEN 'Cloud/DevOps'
        WHEN has_mobile = 1 THEN 'Mobile' WHEN has_testing = 1 THEN 'Testing'
        WHEN has_frontend = 1 THEN 'Frontend' WHEN has_backend = 1 THEN 'Backend' ELSE 'General'
    END AS skill_domain
FROM (SELECT *, coalesce(families, []) AS held FROM search_texts LEFT JOIN gathered USING (job_id))
