WITH worded AS (
    SELECT is_item, doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
placed AS (
    SELECT is_item, doc_id, item_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest([words[place:place + 9] FOR place IN range(1, len(words) + 1)]) AS ahead
    FROM worded
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + len(item.ahead))) AS place
    FROM placed AS doc
    JOIN placed AS item ON doc.ahead[1] = item.ahead[1] AND doc.ahead[1:len(item.ahead)] = item.ahead
    WHERE NOT doc.is_item AND item.is_item AND len(item.ahead) = least(item.n_words, 10)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE NOT is_item
