-- uses: critical_mass_matrix
SELECT unit_id, greatest(max(lq), 1) AS max_lq, greatest(max(headcount), 4) AS max_headcount,
       count(*) FILTER (round(lq, 9) >= 1 AND headcount >= 4) AS strengths,
       count(*) FILTER (round(lq, 9) >= 1 AND headcount < 4) AS niches,
       count(*) FILTER (round(lq, 9) < 1 AND headcount >= 4) AS broad,
       count(*) FILTER (round(lq, 9) < 1 AND headcount < 4) AS marginal,
       count(*) FILTER (lq IS NULL) AS unrated
FROM critical_mass_matrix GROUP BY unit_id
