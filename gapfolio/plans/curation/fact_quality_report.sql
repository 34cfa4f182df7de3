SELECT year AS period, count(*) AS fact_rows, count(*) - count(work_id) AS no_work_rows,
       count(work_id) - count(DISTINCT (work_id, author_id, f.concept_id)) FILTER (work_id IS NOT NULL) AS surplus_rows,
       count(DISTINCT work_id) AS works,
       works - count(DISTINCT work_id) FILTER (institution_ror IS NOT NULL
             AND concept_level IN (2, 3)) AS unreported_works,
       count(DISTINCT f.concept_id) FILTER (concept_level IN (2, 3) AND rated.concept_id IS NULL) AS unrated_concepts
FROM work_facts f
LEFT JOIN (SELECT DISTINCT concept_id, period FROM concept_baseline WHERE global_works > 0) rated
       ON rated.concept_id = f.concept_id AND rated.period = f.year
GROUP BY year
