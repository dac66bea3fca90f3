-- uses: featured_postings
SELECT
    level,
    list_position(['Intern/Fresher', 'Junior', 'Middle', 'Senior', 'Lead', 'Manager', 'Unknown'], level) AS level_order,
    count(*) AS postings, avg(has_ai) AS has_ai, avg(has_python) AS has_python, avg(has_java) AS has_java,
    avg(has_js_ts) AS has_js_ts, avg(has_sql) AS has_sql, avg(has_cloud) AS has_cloud, avg(has_data) AS has_data,
    avg(has_devops) AS has_devops, avg(has_mobile) AS has_mobile, avg(has_testing) AS has_testing,
    avg(requires_english) AS requires_english
FROM featured_postings GROUP BY level HAVING level_order > 0
