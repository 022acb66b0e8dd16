-- uses: translation_documents edited_translations build_combined_index refresh_combined_index
WITH sizes AS (
    SELECT stage, count(*) AS documents
    FROM (
        SELECT 'built' AS stage, * FROM translation_documents UNION ALL SELECT 'refreshed', * FROM edited_translations
    )
    WHERE source_lang = 'sk' AND target_lang = 'fi'
    GROUP BY stage
)
SELECT stage, title_field, term, count(*) AS df, sum(tf)::BIGINT AS cf, documents,
    sum(sum(tf)) OVER (PARTITION BY stage, title_field) / documents AS mean_terms
FROM (
    SELECT 'built' AS stage, * FROM build_combined_index
    UNION ALL BY NAME
    SELECT 'refreshed' AS stage, * FROM refresh_combined_index
) JOIN sizes USING (stage)
WHERE source_lang = 'sk' AND target_lang = 'fi'
GROUP BY stage, title_field, term, documents
