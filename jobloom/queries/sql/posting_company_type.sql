-- uses: raw_slugs, raw_tidied
WITH slugs AS (
    UNPIVOT (SELECT row_id, company_type, company_name, company_industry, job_description FROM raw_slugs)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME field VALUE slug
), searches AS (
    SELECT priority, unnest(searched) AS field, generate_subscripts(searched, 1) AS place FROM company_rules
), texts AS (
    SELECT row_id, priority, string_agg(slug, ' ' ORDER BY place) AS joined FROM slugs JOIN searches USING (field)
    GROUP BY ALL
), found AS (
    SELECT row_id, arg_min(label, priority) AS label
    FROM texts JOIN company_rules USING (priority)
    WHERE len(list_filter(any_of, lambda phrase: contains(joined, phrase))) >= min_hits
    GROUP BY row_id
)
SELECT row_id, label AS company_type, (t.company_type IS NULL AND label IS NOT NULL)::INT AS company_type_inferred
FROM raw_tidied t LEFT JOIN found USING (row_id)
