SELECT concept_id, year AS period, count(DISTINCT work_id) AS global_works FROM work_facts GROUP BY ALL
