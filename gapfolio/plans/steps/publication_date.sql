-- uses: work_dates
SELECT record_id, publication_date, from_publication_date, host_venue.published_date AS venue_date,
       work_dates.published_date
FROM work_docs JOIN work_dates USING (record_id)
