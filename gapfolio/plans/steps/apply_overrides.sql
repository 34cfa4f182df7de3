-- uses: roster_ids, dedupe_overrides
SELECT r.line_no, author_id, o.line_no IS NOT NULL AS overridden, unit_id, unit_name
FROM roster_ids r LEFT JOIN dedupe_overrides o USING (author_id)
