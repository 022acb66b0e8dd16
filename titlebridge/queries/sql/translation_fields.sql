-- Each title of each translation on a row of its own.
-- uses: translation_documents
SELECT source_lang, target_lang, page_id,
    unnest(['original_title', 'translated']) AS title_field, unnest([original_title, translated]) AS text
FROM translation_documents
