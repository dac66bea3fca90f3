-- The slug of every raw column. DuckDB has no compatibility decomposition, so the forms that
-- postings use, full-width letters and the fi ligature, are mapped by hand.
WITH texts AS (
    SELECT * EXCLUDE (file_name), regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM raw_postings
), plain AS (
    SELECT
        row_id,
        translate(
            strip_accents(replace(lower(coalesce(COLUMNS(* EXCLUDE (row_id)), '')), 'ﬁ', 'fi')),
            'đａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９',
            'dabcdefghijklmnopqrstuvwxyz0123456789'
        )
    FROM texts
)
SELECT row_id, location AS plain_location, trim(regexp_replace(COLUMNS(* EXCLUDE (row_id)), '[^a-z0-9]+', ' ', 'g'))
FROM plain
