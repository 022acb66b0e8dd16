-- uses: main_langs text_terms ingest_pages ingest_links stream_dump_ingest
WITH sizes AS (
    SELECT lang, coalesce(sum(stored_rows) FILTER (table_name = 'page'), 0)::BIGINT AS pages,
        coalesce(sum(stored_rows) FILTER (table_name = 'langlinks'), 0)::BIGINT AS links,
        count(*) FILTER (table_name = 'langlinks') AS target_langs
    FROM stream_dump_ingest
    GROUP BY lang
), indexes AS (
    SELECT lang, count(DISTINCT term) AS terms, count(DISTINCT (term, page_id)) AS entries
    FROM ingest_pages JOIN text_terms ON splitter = 'title' AND text = replace(title, '_', ' ')
    WHERE lang IN (FROM main_langs)
    GROUP BY lang
)
SELECT sizes.*, coalesce(terms, 0) AS index_terms, coalesce(entries, 0) AS postings,
    (SELECT count(DISTINCT target_lang) FROM ingest_links) AS manifest_langs
FROM sizes LEFT JOIN indexes USING (lang)
