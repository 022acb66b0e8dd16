-- uses: stream_link_upserts
SELECT * EXCLUDE (effect) FROM stream_link_upserts WHERE target_title IS NOT NULL
UNION ALL BY NAME
SELECT * FROM wiki_links ANTI JOIN stream_link_upserts USING (source_lang, page_id, target_lang)
