SELECT *, institution_ror AS unit_id, year AS period,
       try_cast(regexp_extract(published_date, '^(\d{4}-\d\d-\d\d)(T|$)', 1) AS DATE) AS published_day
FROM work_facts WHERE concept_level IN (2, 3)
