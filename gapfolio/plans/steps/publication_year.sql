-- uses: work_dates
SELECT record_id, published_date, publication_year, year FROM work_docs JOIN work_dates USING (record_id)
