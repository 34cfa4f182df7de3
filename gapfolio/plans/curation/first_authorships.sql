-- uses: all_authorships
SELECT * FROM all_authorships WHERE author_id <> ''
QUALIFY row_number() OVER (PARTITION BY record_id, author_id ORDER BY place) = 1
