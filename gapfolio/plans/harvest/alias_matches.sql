-- uses: all_authorships, ranked_alias_rules
SELECT search_text, line_no, unit_id, unit_name, rule_rank = min(rule_rank) OVER (PARTITION BY search_text) AS is_best
FROM (SELECT DISTINCT search_text FROM all_authorships WHERE search_text <> '')
JOIN (SELECT * FROM ranked_alias_rules WHERE usable) ON regexp_matches(search_text, CASE WHEN usable THEN pattern END)
