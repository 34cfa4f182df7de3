-- uses: roster_authorships, roster_ids
SELECT line_no, author_id, record_id, work_id FROM roster_authorships JOIN roster_ids USING (author_id)
