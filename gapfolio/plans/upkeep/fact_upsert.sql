SELECT DISTINCT * EXCLUDE (is_update) FROM (
    SELECT *, false AS is_update FROM work_facts UNION ALL BY NAME SELECT *, true AS is_update FROM fact_updates
)
WHERE work_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY work_id, author_id ORDER BY harvested_at DESC, is_update DESC) = 1
