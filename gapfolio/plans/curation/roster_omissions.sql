-- uses: roster_authorships = first_authorships, resolve_units, roster_ids, current_records, work_dates
WITH authors AS (
    SELECT record_id, unit_id_auto, author_id, year, author_id IN (SELECT author_id FROM roster_ids) AS is_listed
    FROM resolve_units JOIN work_dates USING (record_id) SEMI JOIN current_records USING (record_id)
    WHERE in_scope
), placed AS (
    SELECT *, bool_or(is_listed) OVER (PARTITION BY unit_id_auto) AS is_harvested,
           bool_or(is_listed) OVER (PARTITION BY unit_id_auto, record_id) AS is_covered
    FROM authors
)
SELECT unit_id_auto, author_id, count(*) AS works, count(*) FILTER (NOT is_covered) AS missed_works,
       min(year) AS first_year, max(year) AS last_year
FROM placed WHERE is_harvested AND NOT is_listed GROUP BY ALL
