"""Fixed schemas and keys of the input tables."""

PAGE_KEY = ["lang", "page_id"]
LINK_KEY = ["source_lang", "page_id", "target_lang"]

DUMP_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_bytes BINARY"

PAGES_SCHEMA = "lang STRING, page_id BIGINT, namespace_id INT, title STRING, is_redirect BOOLEAN, page_len BIGINT"

LINKS_SCHEMA = (
    "source_lang STRING, page_id BIGINT, target_lang STRING, target_title STRING"
)

MANIFESTS_SCHEMA = "last_parse TIMESTAMP, all_langs ARRAY<STRING>"

REQUESTS_SCHEMA = (
    "query_id BIGINT, query_text STRING, source_lang STRING, target_lang STRING, use_combined BOOLEAN, "
    "keep_namespaces BOOLEAN, show_not_found BOOLEAN, caller_id BIGINT, requested_at TIMESTAMP, "
    "received_at TIMESTAMP"
)

PICKS_SCHEMA = "query_id BIGINT, lang STRING, page_id BIGINT, picked_at TIMESTAMP, received_at TIMESTAMP"

TYPED_SEARCHES_SCHEMA = (
    "search_id BIGINT, lang STRING, kind STRING, search_text STRING, term_from STRING, term_to STRING, "
    "id_from BIGINT, id_to BIGINT, boosts ARRAY<STRUCT<word: STRING, boost: DOUBLE>>"
)

LINK_CHANGES_SCHEMA = (
    "change_id BIGINT, source_lang STRING, page_id BIGINT, target_lang STRING, op STRING, "
    "target_title STRING, changed_at TIMESTAMP, received_at TIMESTAMP"
)

PAGE_CHANGES_SCHEMA = (
    "change_id BIGINT, lang STRING, page_id BIGINT, op STRING, namespace_id INT, title STRING, "
    "changed_at TIMESTAMP, received_at TIMESTAMP"
)
