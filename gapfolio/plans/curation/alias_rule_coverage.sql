-- uses: all_authorships, alias_matches, ranked_alias_rules
SELECT line_no, rule_rank, count(is_best) AS matches, count(*) FILTER (is_best) AS wins,
       CASE WHEN NOT usable THEN 'unusable' WHEN matches = 0 THEN 'dead'
            WHEN wins = 0 THEN 'shadowed' ELSE 'active' END AS verdict
FROM ranked_alias_rules LEFT JOIN (alias_matches JOIN all_authorships USING (search_text)) USING (line_no)
GROUP BY line_no, rule_rank, usable
