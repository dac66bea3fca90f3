WITH samples AS (
    SELECT
        location, level, list(experience_years) AS xs, stddev_samp(experience_years) * pow(count(*), -0.2) AS bandwidth,
        min(experience_years) - 3 * bandwidth AS low, max(experience_years) + 3 * bandwidth AS high
    FROM posting_archive
    WHERE experience_years IS NOT NULL AND location IN ('Ho Chi Minh', 'Ha Noi')
        AND level IN ('Intern/Fresher', 'Junior', 'Middle', 'Senior', 'Lead')
    GROUP BY location, level HAVING count(DISTINCT experience_years) > 1
), grid AS (
    SELECT *, low + (high - low) * point / 199 AS years FROM (SELECT *, unnest(range(200))::INT AS point FROM samples)
)
SELECT
    location, level, point, years,
    list_avg(list_transform(xs,
        lambda x: exp(-pow((years - x) / bandwidth, 2) / 2))) / (bandwidth * sqrt(2 * pi())) AS density,
    bandwidth
FROM grid
