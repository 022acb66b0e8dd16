-- The translations that the pages and links give after all valid changes.
-- uses: edited_pages merge_link_changes
SELECT source_lang, target_lang, l.page_id, replace(title, '_', ' ') AS original_title, target_title AS translated
FROM merge_link_changes l JOIN edited_pages p ON p.lang = source_lang AND p.page_id = l.page_id
WHERE target_lang <> source_lang
