-- The work mode that a record states, if any.
-- uses: raw_slugs
SELECT
    row_id,
    CASE
        WHEN contains(remote_option, 'hybrid') THEN 'hybrid'
        WHEN regexp_matches(remote_option, 'remote|wfh|^work from home$') THEN 'remote'
        WHEN regexp_matches(remote_option, 'office|onsite|on site') THEN 'onsite'
    END AS stated
FROM raw_slugs
