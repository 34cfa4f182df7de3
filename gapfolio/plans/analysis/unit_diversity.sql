-- uses: unit_concept_panel
WITH shares AS (
    SELECT * FROM unit_concept_panel WHERE works > 0
), shifts AS (
    SELECT unit_id, period, sum(abs(coalesce(share_unit, 0) - coalesce(earlier, 0))) / 2 AS shift
    FROM shares FULL JOIN (SELECT unit_id, concept_id, period + 1 AS period, share_unit AS earlier FROM shares)
         USING (unit_id, concept_id, period)
    GROUP BY ALL HAVING count(earlier) > 0
)
SELECT unit_id, period, count(*) AS concepts, sum(share_unit * share_unit) AS concentration,
       0 - sum(share_unit * ln(share_unit)) AS entropy,
       first(concept_id ORDER BY works DESC, concept_id) AS top_concept_id, shift
FROM shares LEFT JOIN shifts USING (unit_id, period) GROUP BY ALL
