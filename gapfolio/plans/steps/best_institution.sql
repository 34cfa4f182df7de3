-- uses: roster_authorships
SELECT record_id, author_id, candidate_id, candidate_name FROM roster_authorships
