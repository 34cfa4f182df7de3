-- uses: current_records
SELECT id AS work_id, record_id, fetched_at, title, cited_by_count, versions, first_fetched_at
FROM current_records
JOIN (SELECT id, count(*) AS versions, min(fetched_at) AS first_fetched_at FROM work_docs GROUP BY id) USING (id)
