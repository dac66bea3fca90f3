-- Each posting's values for every ordered pair of numeric features; both are null unless both are known.
-- uses: featured_postings
WITH long AS (
    SELECT * FROM (SELECT job_id,
        COLUMNS('^(experience_years|salary_.*|skills_count|requires_english|has_.*)$')::DOUBLE FROM featured_postings)
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (job_id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.amount + 0 * b.amount AS x, b.amount + 0 * a.amount AS y
FROM long a JOIN long b USING (job_id)
