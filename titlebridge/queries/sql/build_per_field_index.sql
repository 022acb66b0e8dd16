-- uses: translation_fields text_terms
SELECT title_field, if(title_field = 'translated', accented, term) AS term,
    count(DISTINCT (source_lang, target_lang, page_id)) AS df, count(*) AS cf
FROM translation_fields JOIN text_terms USING (text)
WHERE splitter = 'title'
GROUP BY 1, 2
