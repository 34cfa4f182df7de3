-- uses: unit_concept_latest
SELECT * FROM unit_concept_latest WHERE unit_id = 'https://orgs.example/05a17c3e9'
