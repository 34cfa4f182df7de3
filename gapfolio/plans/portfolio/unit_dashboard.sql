-- uses: matrix_points, portfolio_treemap, top_gaps_per_unit
SELECT * EXCLUDE (unit_id) FROM (
    SELECT unit_id, 'matrix' AS panel, concept_id AS item, concept_label AS label, coalesce(lq, 0) AS lq, headcount
    FROM matrix_points
    UNION ALL BY NAME
    SELECT unit_id, 'treemap' AS panel, node AS item, node AS label, size FROM portfolio_treemap
    UNION ALL BY NAME
    SELECT unit_id, 'gaps' AS panel, concept_id AS item, concept_label AS label, coalesce(lq, 0) AS lq, headcount,
           coalesce(global_growth, 0) AS global_growth, gap_score, gap_rank
    FROM top_gaps_per_unit
)
WHERE unit_id = 'https://orgs.example/05a17c3e9'
