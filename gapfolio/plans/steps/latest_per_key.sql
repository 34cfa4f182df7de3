-- uses: cells
SELECT * FROM cells QUALIFY period = max(period) OVER (PARTITION BY unit_id, concept_id)
