SELECT CASE grouping(institution_ror, unit_id_auto, year)
           WHEN 0 THEN 'unit_year' WHEN 2 THEN 'institution_year' WHEN 3 THEN 'institution'
                WHEN 6 THEN 'year' ELSE 'total'
       END AS grain,
       institution_ror, unit_id_auto, year AS period,
       count(DISTINCT work_id) AS works, count(DISTINCT author_id) AS authors, count(DISTINCT concept_id) AS concepts
FROM work_facts
GROUP BY GROUPING SETS ((institution_ror, unit_id_auto, year), (institution_ror, year), (institution_ror), (year), ())
