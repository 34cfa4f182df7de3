-- uses: gaps_portfolio
SELECT unit_id, concept_id, lq, global_growth, gap_score FROM gaps_portfolio
