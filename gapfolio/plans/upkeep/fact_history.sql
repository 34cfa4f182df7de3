WITH sightings AS (
    SELECT DISTINCT work_id, author_id, institution_ror, year, concept_id, concept_level, harvested_at
    FROM (
        SELECT *, false AS is_update FROM work_facts UNION ALL BY NAME SELECT *, true AS is_update FROM fact_updates
    )
    WHERE work_id IS NOT NULL
    QUALIFY is_update = bool_or(is_update) OVER (PARTITION BY work_id, author_id, harvested_at)
), versions AS (
    SELECT work_id, author_id, harvested_at, list((institution_ror, year, concept_id, concept_level)) AS facts
    FROM sightings GROUP BY ALL
), ended AS (
    SELECT s.*, min(v.harvested_at) FILTER (
        v.harvested_at > s.harvested_at
        AND NOT list_contains(v.facts, (institution_ror, year, concept_id, concept_level))
    ) AS valid_to
    FROM sightings s JOIN versions v USING (work_id, author_id) GROUP BY ALL
)
SELECT * EXCLUDE (harvested_at, valid_to), min(harvested_at) AS valid_from, valid_to FROM ended GROUP BY ALL
