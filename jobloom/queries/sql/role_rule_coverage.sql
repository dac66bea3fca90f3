-- uses: fired_role_rules
SELECT priority, label, count(row_id) AS matched, count(*) FILTER (decides) AS decided
FROM role_rules LEFT JOIN fired_role_rules USING (priority, label) GROUP BY priority, label
