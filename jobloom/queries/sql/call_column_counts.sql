SELECT column_name, (SELECT count(*) FROM emergency_calls) AS row_count, non_null
FROM (SELECT count(COLUMNS(*)) FROM emergency_calls) UNPIVOT (non_null FOR column_name IN (COLUMNS(*)))
