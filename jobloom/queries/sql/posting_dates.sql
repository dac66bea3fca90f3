-- uses: raw_tidied
WITH texts AS (
    SELECT row_id, unnest([false, true]) AS is_deadline, unnest([posted_date, deadline]) AS written FROM raw_tidied
), readings AS (
    SELECT
        row_id, is_deadline,
        regexp_extract(written, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]|$)', 1) AS long_form,
        regexp_extract(written, '^[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}$') AS short_form,
        regexp_extract_all(long_form, '[0-9]+')::INT[] AS l,
        regexp_extract_all(short_form, '[0-9]+')::INT[] AS s,
        try(make_date(nullif(l[1], 0), l[2], l[3])) AS year_first,
        try(make_date(nullif(s[3], 0), s[1], s[2])) AS month_first,
        try(make_date(nullif(s[3], 0), s[2], s[1])) AS day_first
    FROM texts
)
SELECT
    row_id,
    max(coalesce(year_first, month_first, day_first)) FILTER (NOT is_deadline) AS posted_date,
    max(coalesce(year_first, day_first, month_first)) FILTER (is_deadline) AS deadline
FROM readings GROUP BY row_id
