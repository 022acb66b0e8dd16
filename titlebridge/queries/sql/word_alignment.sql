-- uses: main_langs term_pairs
WITH RECURSIVE model AS (
    SELECT DISTINCT source_lang, target_lang, source_term, target_term, 1::DOUBLE AS probability, 0 AS step
    FROM term_pairs
    WHERE target_lang IN (FROM main_langs)
    UNION ALL
    SELECT source_lang, target_lang, source_term, target_term,
        sum(credit) / sum(sum(credit)) OVER (PARTITION BY source_lang, target_lang, source_term), step + 1
    FROM (
        SELECT *,
            probability / sum(probability) OVER (PARTITION BY source_lang, target_lang, page_id, target_term) AS credit
        FROM term_pairs JOIN model USING (source_lang, target_lang, source_term, target_term)
        WHERE step < 5
    )
    GROUP BY source_lang, target_lang, source_term, target_term, step
)
SELECT * EXCLUDE (step) FROM model WHERE step = 5 AND round(probability, 6) >= 0.1
