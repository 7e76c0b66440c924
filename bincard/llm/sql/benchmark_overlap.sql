WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
places AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
           FROM (SELECT DISTINCT * FROM texts)),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
),
windows AS (SELECT id, run FROM runs WHERE is_item AND len(run) = least(n, 10)),
hits AS (
    SELECT d.id, w.id::VARCHAR AS item, unnest(range(d.place, d.place + width)) AS place
    FROM (SELECT id, place, width, run[:width] AS run
          FROM runs, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item) d
    JOIN windows w USING (run)
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
) USING (id)
WHERE NOT is_item
