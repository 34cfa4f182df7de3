-- uses: white_space, ranked_alias_rules, dedupe_overrides
WITH best_rules AS (
    SELECT raw_affiliation, line_no, unit_id
    FROM (SELECT DISTINCT raw_affiliation, nullif(trim(raw_affiliation, (FROM white_space)), '') AS stripped
          FROM work_facts)
    JOIN (SELECT * FROM ranked_alias_rules WHERE usable) ON regexp_matches(stripped, CASE WHEN usable THEN pattern END)
    QUALIFY rule_rank = min(rule_rank) OVER (PARTITION BY raw_affiliation)
), reassigned AS (
    SELECT author_id, work_id, unit_id_auto AS old_unit_id,
           CASE WHEN o.line_no IS NOT NULL THEN coalesce(o.unit_id, 'author:' || author_id)
                WHEN r.line_no IS NOT NULL THEN coalesce(r.unit_id, institution_ror, 'author:' || author_id)
                ELSE unit_id_auto END AS new_unit_id
    FROM work_facts LEFT JOIN dedupe_overrides o USING (author_id) LEFT JOIN best_rules r USING (raw_affiliation)
)
SELECT author_id, old_unit_id, new_unit_id, count(*) AS fact_rows, count(DISTINCT work_id) AS works
FROM reassigned WHERE old_unit_id <> new_unit_id GROUP BY ALL
