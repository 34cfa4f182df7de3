WITH main AS (
    SELECT author_id, year, institution_ror, count(DISTINCT work_id) AS works
    FROM work_facts WHERE work_id IS NOT NULL AND year IS NOT NULL AND institution_ror IS NOT NULL
    GROUP BY author_id, year, institution_ror
    QUALIFY row_number() OVER (PARTITION BY author_id, year ORDER BY works DESC, institution_ror) = 1
)
SELECT author_id, year AS period, lag(year) OVER career AS previous_period,
       lag(institution_ror) OVER career AS from_unit, institution_ror AS to_unit, works
FROM main WINDOW career AS (PARTITION BY author_id ORDER BY year) QUALIFY from_unit <> to_unit
