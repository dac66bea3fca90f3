-- uses: dedup_best_row, posting_dates
WITH RECURSIVE winners AS (
    SELECT * FROM dedup_best_row JOIN posting_dates USING (row_id) WHERE title_key <> ''
), candidates AS (
    SELECT e.row_id AS earlier_row_id, l.row_id AS later_row_id, l.title_key AS ours, e.title_key AS theirs
    FROM winners e JOIN winners l
        ON e.source IS NOT DISTINCT FROM l.source AND e.company_key = l.company_key
        AND e.primary_city IS NOT DISTINCT FROM l.primary_city
    WHERE e.title_key || '|' < l.title_key || '|'
        AND coalesce(abs(e.posted_date - l.posted_date) <= 14, true)
        AND coalesce(abs(e.salary_avg - l.salary_avg) * 10 <= greatest(e.salary_avg, l.salary_avg) * 3, true)
        AND levenshtein(e.title_key, l.title_key) * 25 <= (length(e.title_key) + length(l.title_key)) * 2
), stretches AS (
    SELECT earlier_row_id, later_row_id, ours, theirs, 0::BIGINT AS matched FROM candidates
    UNION ALL
    SELECT
        earlier_row_id, later_row_id,
        unnest([left(ours, our_start - 1), substr(ours, our_start + width)]),
        unnest([left(theirs, their_start - 1), substr(theirs, their_start + width)]),
        unnest([width, 0])
    FROM (
        SELECT *, list_max(widths) AS width, list_position(widths, width) AS our_start,
            strpos(theirs, substr(ours, our_start, width)) AS their_start
        FROM (
            SELECT *, list_transform(generate_series(1, length(ours)), lambda i: len(list_filter(
                generate_series(1, length(ours) - i + 1), lambda n: contains(theirs, substr(ours, i, n))
            ))) AS widths
            FROM stretches
        )
    )
    WHERE width > 0
), totals AS (
    SELECT earlier_row_id, later_row_id, sum(matched)::DOUBLE AS matched FROM stretches GROUP BY ALL
)
SELECT earlier_row_id, later_row_id, 2 * matched / (length(ours) + length(theirs)) AS similarity
FROM candidates JOIN totals USING (earlier_row_id, later_row_id)
WHERE similarity >= 0.92
