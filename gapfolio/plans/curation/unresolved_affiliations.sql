WITH texts AS (
    SELECT *, trim(regexp_replace(lower(raw_affiliation), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS affiliation
    FROM work_facts WHERE work_id IS NOT NULL AND affiliation <> ''
), suggestions AS (
    SELECT affiliation, institution_ror AS suggested_ror, count(DISTINCT (work_id, author_id)) AS support
    FROM texts WHERE institution_ror IS NOT NULL GROUP BY affiliation, institution_ror
    QUALIFY row_number() OVER (PARTITION BY affiliation ORDER BY support DESC, institution_ror) = 1
)
SELECT affiliation, count(DISTINCT (work_id, author_id)) AS authorships, count(DISTINCT author_id) AS authors,
       suggested_ror, coalesce(support, 0) AS support
FROM texts LEFT JOIN suggestions USING (affiliation) WHERE starts_with(unit_id_auto, 'author:') GROUP BY ALL
