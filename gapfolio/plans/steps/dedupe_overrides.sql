-- uses: white_space
SELECT * FROM (
    SELECT trim(author_id, (FROM white_space)) AS author_id, line_no,
           nullif(trim(unit_id, (FROM white_space)), '') AS unit_id,
           nullif(trim(unit_name, (FROM white_space)), '') AS unit_name
    FROM author_overrides
)
WHERE author_id <> '' QUALIFY line_no = max(line_no) OVER (PARTITION BY author_id)
