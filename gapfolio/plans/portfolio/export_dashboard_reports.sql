-- uses: unit_concept_latest, critical_mass_matrix, portfolio_treemap, gaps_portfolio
SELECT 'unit_concept_latest' AS report, count(*) AS row_count, count(DISTINCT unit_id) AS units,
       count(*) - count(lq) AS null_lq, coalesce(sum(works_latest), 0)::BIGINT AS total
FROM unit_concept_latest
UNION ALL
SELECT 'critical_mass_matrix', count(*), count(DISTINCT unit_id), count(*) - count(lq),
       coalesce(sum(headcount), 0)::BIGINT
FROM critical_mass_matrix
UNION ALL
SELECT 'portfolio_treemap', count(*), count(DISTINCT unit_id), 0, coalesce(sum(size), 0)::BIGINT FROM portfolio_treemap
UNION ALL
SELECT 'gaps_opportunities', count(*), count(DISTINCT unit_id), count(*) - count(lq),
       coalesce(sum(works_latest), 0)::BIGINT
FROM gaps_portfolio
