-- uses: feature_value_pairs
SELECT feature_a, feature_b, count(x) AS postings,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM feature_value_pairs GROUP BY ALL
