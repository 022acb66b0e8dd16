-- uses: translation_documents edited_translations
SELECT source_lang, target_lang, page_id,
    CASE WHEN o.translated IS NULL THEN 'insert' WHEN n.translated IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    n.original_title, n.translated
FROM translation_documents o FULL JOIN edited_translations n USING (source_lang, target_lang, page_id)
WHERE (o.original_title, o.translated) IS DISTINCT FROM (n.original_title, n.translated)
