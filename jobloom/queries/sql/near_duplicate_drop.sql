-- Walks through each block's pairs in order, keeping the list of rows dropped so far.
-- uses: dedup_best_row, near_duplicate_pairs
WITH RECURSIVE steps AS (
    SELECT
        earlier_row_id, later_row_id,
        dense_rank() OVER (ORDER BY l.source, l.company_key, l.primary_city) AS block,
        row_number() OVER (
            PARTITION BY l.source, l.company_key, l.primary_city ORDER BY l.title_key || '|', e.title_key || '|'
        ) AS step
    FROM near_duplicate_pairs
        JOIN dedup_best_row e ON e.row_id = earlier_row_id JOIN dedup_best_row l ON l.row_id = later_row_id
), walk AS (
    SELECT block, step, earlier_row_id, later_row_id, true AS drops, [later_row_id] AS dropped FROM steps WHERE step = 1
    UNION ALL
    SELECT
        s.block, s.step, s.earlier_row_id, s.later_row_id,
        NOT list_has_any(dropped, [s.earlier_row_id, s.later_row_id]) AS both_stand,
        CASE WHEN both_stand THEN list_append(dropped, s.later_row_id) ELSE dropped END
    FROM walk JOIN steps s ON s.block = walk.block AND s.step = walk.step + 1
)
SELECT row_id, earlier_row_id IS NULL AS kept, earlier_row_id AS duplicate_of
FROM dedup_best_row LEFT JOIN (SELECT * FROM walk WHERE drops) ON row_id = later_row_id
