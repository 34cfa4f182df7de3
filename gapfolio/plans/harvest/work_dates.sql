WITH texts AS (
    SELECT *, coalesce(nullif(publication_date, ''), nullif(from_publication_date, ''),
                       nullif(host_venue.published_date, '')) AS written
    FROM work_docs
), days AS (
    SELECT *, CASE
        WHEN written LIKE '0000%' THEN NULL
        WHEN regexp_full_match(written, '\d{4}') THEN written || '-01-01'
        WHEN regexp_full_match(written, '\d{4}-\d\d') THEN written || '-01'
        WHEN regexp_full_match(written, '\d{8}') THEN written[1:4] || '-' || written[5:6] || '-' || written[7:8]
        WHEN regexp_full_match(written, '(?s)\d{4}-\d\d-\d\d(T.*)?') THEN written[1:10]
    END AS first_day
    FROM texts
)
SELECT record_id, id AS work_id, written AS published_date,
       coalesce(year(try_cast(first_day AS DATE)), publication_year)::INT AS "year",
       coalesce("year" >= 2015, true) AS in_scope
FROM days
