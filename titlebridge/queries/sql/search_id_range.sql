-- uses: main_langs
SELECT search_id, page_id, replace(title, '_', ' ') AS title
FROM typed_searches JOIN wiki_pages USING (lang) JOIN main_langs USING (lang)
WHERE kind = 'id_range' AND page_id BETWEEN id_from AND id_to
