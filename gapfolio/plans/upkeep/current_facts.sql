-- uses: fact_rows_of_all_years
SELECT * FROM (
    SELECT harvest.* EXCLUDE (record_id, in_scope), fetched_at AS harvested_at, 1 AS delivery
    FROM fact_rows_of_all_years harvest JOIN work_docs USING (record_id) WHERE in_scope
    UNION ALL BY NAME SELECT *, 2 AS delivery FROM main.work_facts
    UNION ALL BY NAME SELECT *, 3 AS delivery FROM fact_updates
)
WHERE work_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY work_id, author_id ORDER BY harvested_at DESC, delivery DESC) = 1
