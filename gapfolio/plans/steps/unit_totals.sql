-- uses: cells
SELECT unit_id, period, sum(works)::BIGINT AS works_all FROM cells GROUP BY ALL
