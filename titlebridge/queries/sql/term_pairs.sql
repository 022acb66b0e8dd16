-- Each term of each original title with each term of its translation, and their documents in the pair.
-- uses: build_combined_index
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_lang, target_lang, title_field, term) AS df FROM build_combined_index
)
SELECT source_lang, target_lang, page_id, s.term AS source_term, t.term AS target_term, s.df + t.df AS holders
FROM counted s JOIN counted t USING (source_lang, target_lang, page_id)
WHERE s.title_field = 'original_title' AND t.title_field = 'translated'
