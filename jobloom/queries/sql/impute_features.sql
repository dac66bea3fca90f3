-- uses: featured_postings
WITH modes AS (
    SELECT feature, first(label ORDER BY n DESC, label) AS label
    FROM (
        SELECT feature, label, count(*) AS n
        FROM featured_postings
        UNPIVOT (label FOR feature IN (job_title_group, location, company_type, main_language, main_framework))
        GROUP BY ALL
    )
    GROUP BY feature
)
SELECT
    job_id, coalesce(job_title_group, fill['job_title_group']) AS job_title_group, level,
    coalesce(location, fill['location']) AS location, coalesce(company_type, fill['company_type']) AS company_type,
    remote_option, coalesce(main_language, fill['main_language']) AS main_language,
    coalesce(main_framework, fill['main_framework']) AS main_framework, skill_domain,
    coalesce(experience_years, median(experience_years) OVER ()) AS experience_years,
    skills_count, requires_english, COLUMNS('^has_')
FROM (SELECT *, (SELECT map_from_entries(list((feature, label))) FROM modes) AS fill FROM featured_postings)
