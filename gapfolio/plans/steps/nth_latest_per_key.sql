-- uses: cells
SELECT * FROM cells QUALIFY row_number() OVER (PARTITION BY unit_id, concept_id ORDER BY period DESC) = 8
