-- The valid link changes, each once, with a null title for a delete.
SELECT DISTINCT source_lang, page_id, target_lang, if(op = 'set', target_title, NULL) AS title, changed_at, change_id
FROM link_changes
WHERE op = 'delete' OR op = 'set' AND target_title IS NOT NULL
