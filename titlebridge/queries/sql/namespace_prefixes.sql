-- uses: sourced_links
SELECT target_lang, namespace_id, split_part(target_title, ':', 1) AS prefix, count(*) AS prefix_links,
    (sum(count(*)) OVER (PARTITION BY target_lang, namespace_id))::BIGINT AS all_links
FROM sourced_links
WHERE namespace_id <> 0 AND instr(target_title, ':') > 1
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY target_lang, namespace_id ORDER BY prefix_links DESC, prefix) = 1
