-- uses: roster_authorships
SELECT record_id, author_id, search_text FROM roster_authorships
