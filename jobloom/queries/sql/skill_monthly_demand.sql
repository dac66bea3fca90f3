-- uses: skill_matches
WITH dated AS (
    SELECT job_id, date_trunc('month', posted_date)::DATE AS first_day FROM posting_archive
    WHERE posted_date IS NOT NULL
), counts AS (
    SELECT skill, first_day, count(*) AS n FROM dated JOIN skill_matches USING (job_id) GROUP BY ALL
), months AS (
    SELECT first_day, count(*) AS market, (SELECT list(DISTINCT skill) FROM counts) AS skills FROM dated
    GROUP BY first_day
), cells AS (
    SELECT skill, first_day, market, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(skills) AS skill FROM months) LEFT JOIN counts USING (skill, first_day)
)
SELECT c.skill, strftime(c.first_day, '%Y-%m') AS month, c.n AS postings, c.n / c.market AS share, c.n - p.n AS change
FROM cells c LEFT JOIN cells p ON p.skill = c.skill AND p.first_day = c.first_day - INTERVAL 1 MONTH
