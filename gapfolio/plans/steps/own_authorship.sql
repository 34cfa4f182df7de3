-- uses: roster_authorships
SELECT record_id, author_id, display_name, raw_affiliation_string FROM roster_authorships
