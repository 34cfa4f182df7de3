-- uses: cells, critical_mass
WITH pairs AS (
    SELECT unit_id, active_hits, list(works ORDER BY period DESC) AS series
    FROM cells JOIN critical_mass USING (unit_id, concept_id) GROUP BY unit_id, concept_id, active_hits
)
SELECT unit_id, threshold, lookback, count(*) AS concepts, count(*) FILTER (active_hits >= threshold) AS staffed,
       count(*) FILTER (series[lookback] > 0) AS measurable,
       count(*) FILTER (series[lookback] > 0 AND series[1] > series[lookback]) AS growing,
       count(*) FILTER (series[lookback] > 0 AND series[1] > series[lookback]
             AND active_hits >= threshold) AS staffed_growing
FROM (SELECT *, unnest([2, 4, 6, 8]) AS lookback FROM (SELECT *, unnest([2, 4, 6, 8]) AS threshold FROM pairs))
GROUP BY ALL
