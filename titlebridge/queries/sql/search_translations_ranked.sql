-- uses: requests text_terms translation_documents build_combined_index
WITH figures AS (
    SELECT *, (SELECT count(*) FROM translation_documents) AS n,
        count(*) OVER (PARTITION BY title_field, term) AS df, sum(tf) OVER (PARTITION BY title_field) AS total
    FROM build_combined_index
), asked AS (
    SELECT DISTINCT query_id, term, unnest(['forward', 'reverse']) AS direction,
        unnest(['original_title', 'translated']) AS title_field,
        unnest([r.source_lang, r.target_lang]) AS source_lang, unnest([r.target_lang, r.source_lang]) AS target_lang
    FROM requests r JOIN text_terms ON splitter = 'combined' AND text = query_text
), scored AS (
    SELECT query_id, direction, source_lang, target_lang, page_id, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * field_terms / (total / n)))
    ) AS score
    FROM asked JOIN figures USING (title_field, source_lang, target_lang, term)
    GROUP BY ALL
)
SELECT query_id, direction,
    row_number() OVER (PARTITION BY query_id, direction ORDER BY round(score, 6) DESC, page_id)::INT AS hit_rank,
    page_id, original_title, translated, score
FROM scored JOIN translation_documents USING (source_lang, target_lang, page_id)
QUALIFY hit_rank <= 10
