-- uses: white_space
SELECT line_no, author_id, count(*) OVER (PARTITION BY author_id) AS listings
FROM (SELECT line_no, trim(author_id, (FROM white_space)) AS author_id FROM roster)
WHERE author_id NOT IN ('', 'nan')
