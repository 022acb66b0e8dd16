-- The raw tokens of every text in the tables, under each way of splitting.
-- uses: ingest_pages
WITH texts AS (
    SELECT replace(title, '_', ' ') AS text FROM wiki_pages
    UNION SELECT replace(title, '_', ' ') FROM page_changes
    UNION SELECT replace(title, '_', ' ') FROM ingest_pages
    UNION SELECT target_title FROM wiki_links
    UNION SELECT target_title FROM link_changes
    UNION SELECT query_text FROM lookup_requests
    UNION SELECT unnest([search_text, term_from, term_to]) FROM typed_searches
    UNION SELECT unnest(boosts).word FROM typed_searches
), split AS (
    SELECT 'title' AS splitter, text, regexp_extract_all(text, '[\pL\pN_]+(?:\.[\pL\pN_]+)*') AS tokens FROM texts
    UNION ALL SELECT 'combined', text, regexp_extract_all(text, '[\pL\pN_]+(?:[.''’][\pL\pN_]+)*') FROM texts
    UNION ALL SELECT DISTINCT 'typed', query_text, regexp_extract_all(query_text, '[\pL\pN_]+(?:\.[\pL\pN_]+)*')
    FROM lookup_requests
    UNION ALL SELECT DISTINCT 'whole', text, [text] FROM (
        SELECT unnest([search_text, term_from, term_to]) AS text FROM typed_searches
    )
)
SELECT splitter, text, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split
