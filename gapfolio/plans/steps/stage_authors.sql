-- uses: coerce_numeric
SELECT line_no, nullif(name, '') AS name, nullif(author_id, '') AS author_id, '' AS affiliation,
       max(number) FILTER (figure = 'h_index') AS h_index,
       max(number) FILTER (figure = 'i10_index') AS i10_index,
       max(number) FILTER (figure = 'works_count') AS works_count,
       max(number) FILTER (figure = 'total_citations') AS total_citations
FROM roster JOIN coerce_numeric USING (line_no) GROUP BY ALL
