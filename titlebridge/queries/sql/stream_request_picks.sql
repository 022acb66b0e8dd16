-- uses: requests
SELECT r.query_id, count(picked_at) OVER (PARTITION BY r.query_id) AS picks,
    picked_at AS first_picked_at, lang AS first_lang, page_id AS first_page_id
FROM requests r
LEFT JOIN (
    SELECT DISTINCT query_id, lang, page_id, picked_at FROM lookup_picks WHERE lang IS NOT NULL AND page_id IS NOT NULL
) p ON p.query_id = r.query_id AND picked_at BETWEEN requested_at AND requested_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.query_id ORDER BY picked_at, lang, page_id) = 1
