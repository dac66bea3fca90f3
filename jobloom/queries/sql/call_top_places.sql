SELECT field, place, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, place)::INT AS position,
    count(*) AS calls
FROM emergency_calls UNPIVOT (place FOR field IN (zip, twp))
GROUP BY field, place QUALIFY position <= 5
