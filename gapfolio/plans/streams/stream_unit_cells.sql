-- uses: cells
SELECT *, sum(works) OVER (PARTITION BY unit_id, period)::BIGINT AS works_all,
       works / nullif(works_all, 0) AS share_unit FROM cells
