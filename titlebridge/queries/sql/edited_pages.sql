-- The pages of the main languages after all valid page changes.
-- uses: main_langs
SELECT lang, page_id, title
FROM (
    SELECT lang, page_id, title FROM wiki_pages
    UNION ALL BY NAME
    SELECT lang, page_id, if(op = 'set', title, NULL) AS title, changed_at, change_id
    FROM page_changes
    WHERE op = 'delete' OR op = 'set' AND title IS NOT NULL
) JOIN main_langs USING (lang)
QUALIFY row_number() OVER (PARTITION BY lang, page_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND title IS NOT NULL
