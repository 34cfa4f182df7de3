-- uses: current_records, work_dates, work_concepts
SELECT concept_id, year AS period, count(DISTINCT id) AS global_works
FROM current_records JOIN work_dates USING (record_id) JOIN work_concepts USING (record_id) GROUP BY ALL
