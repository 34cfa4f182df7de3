-- uses: good_pages
SELECT * FROM good_pages
QUALIFY row_number() OVER (PARTITION BY author_id, page_cursor ORDER BY fetched_at DESC, page_id DESC) = 1
