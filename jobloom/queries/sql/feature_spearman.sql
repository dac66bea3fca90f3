-- uses: feature_value_pairs
WITH ranked AS (
    SELECT
        feature_a, feature_b,
        0 * x + rank() OVER (PARTITION BY feature_a, feature_b ORDER BY x)
            + (count(*) OVER (PARTITION BY feature_a, feature_b, x) - 1) / 2 AS rx,
        0 * y + rank() OVER (PARTITION BY feature_a, feature_b ORDER BY y)
            + (count(*) OVER (PARTITION BY feature_a, feature_b, y) - 1) / 2 AS ry
    FROM feature_value_pairs
    WHERE feature_a NOT LIKE 'salary%' AND feature_b NOT LIKE 'salary%'
)
SELECT
    feature_a, feature_b, count(rx) AS postings,
    CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS rho,
    CASE WHEN abs(rho) >= 0.1 THEN rho END AS shown_rho
FROM ranked GROUP BY feature_a, feature_b
