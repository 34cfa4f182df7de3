-- uses: gaps_with_headcount
SELECT unit_id, concept_id,
       row_number() OVER (PARTITION BY unit_id ORDER BY round(gap_score, 9) DESC, concept_id)::INT AS gap_rank,
       concept_label, lq, headcount, global_growth, gap_score
FROM gaps_with_headcount QUALIFY gap_rank <= 50
