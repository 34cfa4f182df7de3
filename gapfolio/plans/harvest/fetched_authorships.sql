-- uses: all_authorships
SELECT d.record_id, d.author_id, a.* EXCLUDE (record_id, author_id)
FROM work_docs d LEFT JOIN all_authorships a ON a.record_id = d.record_id AND a.author_id = d.author_id
QUALIFY row_number() OVER (PARTITION BY d.record_id ORDER BY place) = 1
