-- uses: gaps_portfolio, critical_mass
WITH units AS (
    SELECT DISTINCT work_id, institution_ror FROM work_facts
), ties AS (
    SELECT a.institution_ror AS unit_id, b.institution_ror AS partner_id, count(*) AS joint_works
    FROM units a JOIN units b USING (work_id) WHERE a.institution_ror <> b.institution_ror GROUP BY ALL
)
SELECT g.unit_id, g.concept_id, partner_id,
       row_number() OVER (
           PARTITION BY g.unit_id, g.concept_id ORDER BY joint_works DESC, active_hits DESC, partner_id
       )::INT AS partner_rank,
       joint_works, active_hits AS partner_hits, gap_score
FROM gaps_portfolio g JOIN ties USING (unit_id)
JOIN critical_mass m ON m.unit_id = partner_id AND m.concept_id = g.concept_id
WHERE round(gap_score, 9) > 0 AND has_critical_mass QUALIFY partner_rank <= 3
