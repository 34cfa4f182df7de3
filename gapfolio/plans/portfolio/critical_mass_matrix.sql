-- uses: unit_scorecard
SELECT unit_id, concept_id, lq, active_hits AS headcount FROM unit_scorecard
