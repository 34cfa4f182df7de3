-- uses: placed_works, peer_name_matches
WITH own AS (
    SELECT unit_id, concept_id, count(DISTINCT work_id) AS works
    FROM placed_works WHERE period BETWEEN 2022 AND 2025 GROUP BY ALL
), peers AS (
    SELECT * FROM own SEMI JOIN peer_name_matches USING (unit_id)
), compared AS (
    SELECT *, works / sum(works) OVER (PARTITION BY unit_id) AS share_unit,
           (SELECT sum(works) FROM peers p WHERE p.unit_id <> own.unit_id) AS peer_total,
           (SELECT coalesce(sum(works), 0)::BIGINT FROM peers p
            WHERE p.unit_id <> own.unit_id AND p.concept_id = own.concept_id) AS peer_works,
           (SELECT count(*)::INT
                 FROM peers p WHERE p.concept_id = own.concept_id AND p.works > own.works) AS peers_ahead
    FROM own
)
SELECT unit_id, concept_id, works, share_unit, peer_works, peer_works / peer_total AS share_peers,
       share_unit / nullif(share_peers, 0) AS peer_lq, peers_ahead
FROM compared
