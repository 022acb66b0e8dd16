-- uses: main_langs language_pair_counts
WITH titles AS (
    SELECT lang, title, count(*) AS copies, max(count(*)) OVER (PARTITION BY lang) AS most
    FROM wiki_pages
    GROUP BY lang, title
), page_figures AS (
    SELECT lang, coalesce(sum(copies), 0)::BIGINT AS pages_total,
        coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_pages,
        coalesce(list(title ORDER BY title) FILTER (copies = most), []) AS most_duplicated_page,
        coalesce(max(copies), 0) AS most_page_duplicates
    FROM main_langs LEFT JOIN titles USING (lang)
    GROUP BY lang
), link_figures AS (
    SELECT lang, count(links) AS translation_languages_count, avg(links) AS average_translations,
        max(links) AS most_translations,
        first(target_lang ORDER BY links DESC, target_lang) FILTER (links > 0) AS most_translated_language,
        max(links) FILTER (target_lang = 'cs') AS to_lang_cs,
        max(links) FILTER (target_lang = 'fi') AS to_lang_fi,
        max(links) FILTER (target_lang = 'sk') AS to_lang_sk
    FROM main_langs LEFT JOIN language_pair_counts ON source_lang = lang
    GROUP BY lang
)
SELECT * FROM page_figures JOIN link_figures USING (lang)
