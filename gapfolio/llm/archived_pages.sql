WITH compared AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
), typed AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS revisits FROM compared
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN largest END AS refers_to
FROM typed
