-- uses: placed_works
WITH RECURSIVE recent AS (
    SELECT DISTINCT unit_id, concept_id, work_id, author_id FROM placed_works WHERE period BETWEEN 2022 AND 2025
), links AS (
    SELECT DISTINCT unit_id, concept_id, a.author_id, b.author_id AS mate
    FROM recent a JOIN recent b USING (unit_id, concept_id, work_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.unit_id, r.concept_id, r.author_id, l.mate
    FROM reach r JOIN links l ON l.unit_id = r.unit_id AND l.concept_id = r.concept_id AND l.author_id = r.mate
)
SELECT unit_id, concept_id, count(*) AS authors, count(DISTINCT team) AS teams, max(members) AS largest_team,
       largest_team >= 4 AS has_connected_mass
FROM (SELECT unit_id, concept_id, author_id, min(mate) AS team, count(*) AS members FROM reach GROUP BY ALL)
GROUP BY unit_id, concept_id
