-- uses: white_space
SELECT line_no, row_number() OVER (ORDER BY priority DESC, line_no)::INT AS rule_rank,
       pattern, unit_id, unit_name, priority, try(regexp_matches('', pattern)) IS NOT NULL AS usable
FROM (
    SELECT line_no, coalesce(priority, 0) AS priority,
           nullif(trim(pattern, (FROM white_space)), '') AS pattern,
           nullif(trim(unit_id, (FROM white_space)), '') AS unit_id,
           nullif(trim(unit_name, (FROM white_space)), '') AS unit_name
    FROM unit_aliases
)
