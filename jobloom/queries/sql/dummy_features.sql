-- uses: featured_postings
SELECT
    job_id,
    list_transform(vocabulary, lambda skill: list_contains(skills_extracted, skill)::INT) AS skill_vector,
    list_contains(skills_extracted, 'python')::INT AS skill_python,
    list_contains(skills_extracted, 'java')::INT AS skill_java,
    list_contains(skills_extracted, 'react')::INT AS skill_reactjs,
    (remote_option IS NOT DISTINCT FROM 'remote')::INT AS is_remote,
    (location IS NOT DISTINCT FROM 'Ho Chi Minh')::INT AS is_hcm,
    (location IS NOT DISTINCT FROM 'Ha Noi')::INT AS is_hanoi
FROM (SELECT *, (SELECT list(skill ORDER BY skill) FROM skill_terms) AS vocabulary FROM featured_postings)
