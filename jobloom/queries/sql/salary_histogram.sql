WITH paid AS (
    SELECT
        list(salary_avg) AS xs, min(salary_avg) = max(salary_avg) AS flat,
        min(salary_avg) - flat::INT * 5e5 AS low, max(salary_avg) + flat::INT * 5e5 AS high,
        CASE WHEN NOT flat THEN stddev_samp(salary_avg / 1e6) * pow(count(*), -0.2) END AS bandwidth
    FROM posting_archive WHERE salary_avg IS NOT NULL HAVING count(*) > 0
), bins AS (
    SELECT *, (low + (high - low) * bin / 30) / 1e6 AS bin_from, (low + (high - low) * (bin + 1) / 30) / 1e6 AS bin_to
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM paid)
), measured AS (
    SELECT
        bin, bin_from, bin_to,
        len(list_filter(xs, lambda x: least(floor(30 * (x - low) / (high - low)), 29) = bin)) AS postings,
        list_avg(list_transform(xs, lambda x: exp(-pow(((bin_from + bin_to) / 2 - x / 1e6) / bandwidth, 2) / 2)))
            / (bandwidth * sqrt(2 * pi())) AS density
    FROM bins
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM measured
