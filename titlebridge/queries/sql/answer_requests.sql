-- uses: requests title_lookups translate_two_way
WITH hits AS (
    SELECT query_id, hit_rank, source_title, target_title, false AS combined FROM title_lookups
    UNION ALL SELECT query_id, hit_rank, source_title, target_title, true FROM translate_two_way
), chosen AS (
    SELECT *, if(
        len(string_split(target_title, ':')) > len(string_split(source_title, ':')) AND target_title NOT LIKE ':%',
        substr(target_title, instr(target_title, ':') + 1),
        target_title
    ) AS cleaned
    FROM hits JOIN requests USING (query_id)
    WHERE combined = coalesce(use_combined, false) AND target_title IS NOT NULL
)
SELECT query_id, hit_rank, source_title, target_title FROM chosen WHERE keep_namespaces
UNION ALL
SELECT query_id, min(hit_rank), source_title, cleaned FROM chosen WHERE keep_namespaces IS NOT TRUE GROUP BY ALL
