-- uses: clean_postings
WITH figures AS (
    SELECT
        (SELECT count(*) FROM raw_postings) AS raw_rows,
        count(*) AS clean_rows,
        (SELECT count(*) FROM raw_postings) - count(*) AS dropped_rows,
        coalesce(sum(has_salary), 0) AS rows_with_salary,
        round_even(sum(has_salary) * 10000 / count(*), 0) / 10000 AS salary_coverage,
        count(DISTINCT location) AS unique_locations,
        count(DISTINCT location_bucket) AS unique_location_buckets,
        count(DISTINCT job_title_group) AS unique_job_title_groups,
        count(DISTINCT level) AS unique_levels,
        coalesce(sum(is_multi_location), 0) AS multi_location_rows,
        coalesce(sum(company_type_inferred), 0) AS company_type_inferred_rows
    FROM clean_postings
)
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
