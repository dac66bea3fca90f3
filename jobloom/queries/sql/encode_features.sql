-- uses: impute_features
WITH numbers AS (
    UNPIVOT (SELECT job_id, COLUMNS('^(experience_years|skills_count|requires_english|has_.*)$')::DOUBLE
        FROM impute_features)
    ON COLUMNS(* EXCLUDE (job_id)) INTO NAME feature VALUE x
), moments AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) < max(x) AS varies FROM numbers GROUP BY feature
)
SELECT job_id, feature, CASE WHEN varies THEN (x - mean) / deviation ELSE 0 END AS value FROM numbers
JOIN moments USING (feature)
UNION ALL
SELECT job_id, field || '=' || label, 1
FROM impute_features UNPIVOT (label FOR field IN (
    job_title_group, level, location, company_type, remote_option, main_language, main_framework, skill_domain
))
