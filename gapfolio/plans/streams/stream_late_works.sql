WITH late AS (
    SELECT institution_ror, year, count(DISTINCT work_id) AS late_works,
           min(harvested_at) AS first_harvested_at, max(harvested_at) AS last_harvested_at
    FROM fact_updates ANTI JOIN work_facts USING (work_id, institution_ror, year)
    WHERE work_id IS NOT NULL AND institution_ror IS NOT NULL
         AND year <= year(make_timestamp(epoch_us(harvested_at))) - 2
    GROUP BY ALL
)
SELECT institution_ror AS unit_id, year AS period, late_works, count(DISTINCT work_id) AS known_works,
       first_harvested_at, last_harvested_at
FROM late LEFT JOIN work_facts USING (institution_ror, year) GROUP BY ALL
