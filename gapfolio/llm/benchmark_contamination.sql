WITH texts AS (
    SELECT row_number() OVER () AS place, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), numbered AS MATERIALIZED (
    SELECT place, id, is_item, len(words) AS n_words, words FROM texts
), following AS MATERIALIZED (
    SELECT place, id, is_item, n_words, position,
           list(word) OVER (PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS position FROM numbered)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, ahead AS words FROM following
    WHERE is_item AND len(ahead) = least(n_words, 13)
), occurrences AS (
    SELECT place, item_id, unnest(range(position, position + len(words))) AS hit
    FROM following JOIN windows ON ahead[1] = words[1] AND ahead[:len(words)] = words
    WHERE NOT is_item
), totals AS (
    SELECT place, count(DISTINCT hit) AS hits, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences GROUP BY place
)
SELECT id AS doc_id, n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM numbered LEFT JOIN totals USING (place) WHERE NOT is_item
