-- uses: translation_fields text_terms
SELECT source_lang, target_lang, page_id, title_field, term, count(*)::INT AS tf,
    (sum(count(*)) OVER (PARTITION BY source_lang, target_lang, page_id, title_field))::INT AS field_terms
FROM translation_fields JOIN text_terms USING (text)
WHERE splitter = 'combined'
GROUP BY source_lang, target_lang, page_id, title_field, term
