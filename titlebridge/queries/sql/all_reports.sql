-- uses: backlink_audit stats_report top_terms repeated_terms
SELECT 'backlinks' AS report, source_lang AS lang, 'dead_titles:' || target_lang AS item, dead_titles::DOUBLE AS figure
FROM backlink_audit
UNION ALL SELECT 'backlinks', source_lang, 'masked_paths:' || target_lang, masked_paths FROM backlink_audit
UNION ALL SELECT 'term_frequency', lang, term, cf FROM top_terms
UNION ALL SELECT 'multiple_occurrences', lang, term, cf FROM repeated_terms
UNION ALL SELECT 'stats', lang, item, figure
FROM stats_report UNPIVOT INCLUDE NULLS (figure FOR item IN (
    pages_total, duplicate_pages, most_page_duplicates, translation_languages_count, average_translations,
    most_translations, to_lang_cs, to_lang_fi, to_lang_sk
))
