-- uses: topic_rows
SELECT * FROM topic_rows WHERE unit_id IS NOT NULL AND work_id IS NOT NULL
