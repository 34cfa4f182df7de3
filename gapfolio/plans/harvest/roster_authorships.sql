-- uses: all_authorships, roster_ids
SELECT * FROM all_authorships WHERE author_id IN (SELECT author_id FROM roster_ids)
QUALIFY row_number() OVER (PARTITION BY record_id, author_id ORDER BY place) = 1
