-- uses: topic_rows, concept_momentum
WITH rising AS (
    SELECT concept_id, global_growth
    FROM concept_momentum SEMI JOIN topic_rows USING (concept_id) WHERE global_growth > 0
), units AS (
    SELECT unit_id, list(DISTINCT concept_id) AS touched FROM topic_rows WHERE unit_id IS NOT NULL GROUP BY unit_id
)
SELECT unit_id, concept_id,
       row_number() OVER (PARTITION BY unit_id ORDER BY global_growth DESC, concept_id)::INT AS growth_rank,
       global_growth
FROM units JOIN rising ON NOT list_contains(touched, concept_id) QUALIFY growth_rank <= 50
