-- uses: current_records
WITH units AS (
    SELECT DISTINCT id, coalesce(nullif(institution.ror, ''), nullif(institution.id, '')) AS unit_id
    FROM (SELECT id, unnest(entry.institutions) AS institution
          FROM (SELECT id, unnest(authorships) AS entry FROM current_records))
    WHERE unit_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM units
)
SELECT a.unit_id AS unit_a, b.unit_id AS unit_b, count(*) AS joint_works, sum(1 / (size - 1)) AS strength
FROM sized a JOIN units b USING (id) WHERE a.unit_id < b.unit_id GROUP BY ALL
