"""Schemas and storage layouts for all tables in a store."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.operators.ranking import latest
from titlebridge.sources import schemas
from titlebridge.sources.store import Table

# Lineage columns for pages and links. Batch loads leave these null, so any edit overrides a batch-loaded row.
_LINEAGE_SCHEMA = (
    "changed_at TIMESTAMP, last_change_id BIGINT, "
    "dump_position STRUCT<file_name: STRING, line_no: BIGINT, place: INT>"
)


def _merge_latest_records(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest record per key by edit order, then dump position, regardless of write order."""
    return latest(rows, key, ["changed_at", "last_change_id", "dump_position"])


def _merge_by_aggregates(**aggregates):
    """Build a merge function that combines partial results per key, using the given aggregate for each column."""
    return lambda rows, key: rows.groupBy(*key).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


# For tables partitioned only by a low-cardinality column (main language or title field).
_table_without_rebalance = partial(Table, rebalance=False)

PAGES = Table(
    "pages",
    f"{schemas.PAGES_SCHEMA}, {_LINEAGE_SCHEMA}",
    partition_by=("lang",),
    sort_by=("page_id",),
    key=tuple(schemas.PAGE_KEY),
    merge=_merge_latest_records,
    live="title IS NOT NULL",
)

LINKS = Table(
    "links",
    f"{schemas.LINKS_SCHEMA}, {_LINEAGE_SCHEMA}",
    partition_by=("source_lang",),
    sort_by=("target_lang", "page_id"),
    key=tuple(schemas.LINK_KEY),
    merge=_merge_latest_records,
    live="target_title IS NOT NULL",
)

# Layout of the links table for full dump loads. Edit batches are too small to partition by language pair.
LINKS_BY_PAIR = replace(
    LINKS, partition_by=("source_lang", "target_lang"), sort_by=("page_id",)
)

MANIFEST = Table(
    "manifest",
    f"{schemas.MANIFESTS_SCHEMA}, previous_parse TIMESTAMP",
    file_format="json",
)

LANGUAGE_PAIRS = Table("language_pairs", "source_lang STRING, target_lang STRING")

DUMP_LEDGER = Table(
    "dump_ledger",
    "file_name STRING, lang STRING, table_name STRING, status STRING, line_count BIGINT, stored_rows BIGINT, "
    "fingerprint STRING",
    key=("file_name",),
)

_TRANSLATION_SCHEMA = "source_lang STRING, target_lang STRING, page_id BIGINT, original_title STRING, translated STRING"

TRANSLATIONS = _table_without_rebalance(
    "translations",
    _TRANSLATION_SCHEMA,
    partition_by=("source_lang",),
    sort_by=("target_lang", "page_id"),
    key=tuple(schemas.LINK_KEY),
    live="translated IS NOT NULL",
)

REJECTED_LINK_CHANGES = Table(
    "rejected_link_changes", schemas.LINK_CHANGES_SCHEMA, key=("change_id",)
)
REJECTED_PAGE_CHANGES = Table(
    "rejected_page_changes", schemas.PAGE_CHANGES_SCHEMA, key=("change_id",)
)


@dataclass(frozen=True)
class IndexTables:
    """The four tables of an inverted index; see :class:`titlebridge.operators.indexing.Index`.

    A translation index may also have a row in ``languages`` listing the languages it is restricted to.
    """

    documents: Table
    postings: Table
    vocabulary: Table
    corpus: Table
    languages: Table | None = None


_POSTING_SCHEMA = "term STRING, page_id BIGINT, tf INT, length INT, wording STRING"


def _define_statistics_tables(
    index_name: str, collection_col: str
) -> tuple[Table, Table]:
    """Define the vocabulary and corpus tables. Both hold sums, so updates are stored as deltas."""
    vocabulary = _table_without_rebalance(
        f"{index_name}/vocabulary",
        f"{collection_col} STRING, term STRING, df BIGINT, cf BIGINT, shards BIGINT",
        partition_by=(collection_col,),
        sort_by=("term",),
        key=(collection_col, "term"),
        merge=_merge_by_aggregates(df=F.sum, cf=F.sum, shards=F.bit_or),
        live="df > 0",
        clustered=True,
    )
    corpus = Table(
        f"{index_name}/corpus",
        f"{collection_col} STRING, documents BIGINT, total_terms BIGINT, mean_terms DOUBLE",
    )
    return vocabulary, corpus


_TITLE_SCHEMA = "lang STRING, page_id BIGINT, title STRING, terms ARRAY<STRING>"


def _define_title_index(name: str) -> IndexTables:
    documents = _table_without_rebalance(
        f"{name}/documents",
        _TITLE_SCHEMA,
        partition_by=("lang",),
        sort_by=("page_id",),
        key=tuple(schemas.PAGE_KEY),
        live="title IS NOT NULL",
    )
    postings = _table_without_rebalance(
        f"{name}/postings",
        f"lang STRING, {_POSTING_SCHEMA}, positions ARRAY<INT>",
        partition_by=("lang",),
        sort_by=("term", "page_id"),
        key=("lang", "term", "page_id"),
        live="tf IS NOT NULL",
        clustered=True,
    )
    return IndexTables(documents, postings, *_define_statistics_tables(name, "lang"))


TITLE_INDEX = _define_title_index("title_index")

# The same index over Unicode-normalized titles.
PLAIN_TITLE_INDEX = _define_title_index("plain_title_index")


def _define_dictionary_table(name: str, lookup_col: str, data_type: str) -> Table:
    schema = f"lang STRING, term STRING, length INT, {lookup_col} {data_type}"
    key = (lookup_col, "term", "lang")
    return Table(
        name,
        schema,
        sort_by=(lookup_col, "term"),
        key=key,
        live="length > 0",
        clustered=True,
    )


DELETIONS = _define_dictionary_table("title_index/deletions", "variant", "BIGINT")
ROTATIONS = _define_dictionary_table("title_index/rotations", "rotation", "STRING")
CHAMPION_LISTS = Table(
    "title_index/champions",
    "lang STRING, term STRING, champions ARRAY<STRUCT<page_id: BIGINT, tf: INT, length: INT>>",
    sort_by=("term",),
    key=("term", "lang"),
    live="champions IS NOT NULL",
    clustered=True,
)

# Optional title index tables, keyed by their names in an opened index.
SEARCH_AIDS = {
    "deletions": DELETIONS,
    "rotations": ROTATIONS,
    "champions": CHAMPION_LISTS,
}


def _define_link_title_index(name: str) -> IndexTables:
    """Define a link title index, unpartitioned because links span hundreds of languages, most with few rows."""
    vocabulary, corpus = _define_statistics_tables(name, "lang")
    documents = Table(
        f"{name}/documents",
        _TITLE_SCHEMA,
        key=tuple(schemas.PAGE_KEY),
        live="title IS NOT NULL",
    )
    postings = Table(
        f"{name}/postings",
        f"lang STRING, {_POSTING_SCHEMA}",
        sort_by=("term", "page_id"),
        key=("lang", "term", "page_id"),
        live="tf IS NOT NULL",
        clustered=True,
    )
    return IndexTables(
        documents, postings, replace(vocabulary, partition_by=()), corpus
    )


LINK_TITLE_INDEX = _define_link_title_index("link_title_index")
LINK_BIGRAM_INDEX = _define_link_title_index("link_bigram_index")

# Bytes of stored translations to index per task. Sorting their postings takes about 20 times as much memory.
INVERTED_BYTES_PER_TASK = 16 * 1024 * 1024


def _define_translation_index(name: str) -> IndexTables:
    documents = _table_without_rebalance(
        f"{name}/documents",
        f"{_TRANSLATION_SCHEMA}, original_title_terms ARRAY<STRING>, translated_terms ARRAY<STRING>",
        partition_by=("source_lang",),
        sort_by=("target_lang", "page_id"),
        key=tuple(schemas.LINK_KEY),
        live="translated IS NOT NULL",
        row_group_bytes=INVERTED_BYTES_PER_TASK // 2,
    )
    postings = Table(
        f"{name}/postings",
        f"title_field STRING, source_lang STRING, target_lang STRING, {_POSTING_SCHEMA}",
        sort_by=("term", "page_id"),
        key=("title_field", "term", *schemas.LINK_KEY),
        live="tf IS NOT NULL",
        clustered=True,
        # Range-partitioning the postings would be the largest shuffle in the index build.
        overlapping=True,
    )
    languages = Table(
        f"{name}/languages",
        "source_langs ARRAY<STRING>, target_langs ARRAY<STRING>",
        file_format="json",
    )
    return IndexTables(
        documents, postings, *_define_statistics_tables(name, "title_field"), languages
    )


COMBINED_INDEX = _define_translation_index("combined_index")
PER_FIELD_INDEX = _define_translation_index("per_field_index")

ANSWERS = Table(
    "answers",
    "query_id BIGINT, status STRING, hits INT, translated_hits INT, source_title STRING, target_title STRING",
)

HOURLY_REQUESTS = Table(
    "hourly_requests",
    "window_start TIMESTAMP, source_lang STRING, requests BIGINT, combined_requests BIGINT, late_requests BIGINT",
    key=("window_start", "source_lang"),
)

REQUEST_PICKS = Table(
    "request_picks",
    "query_id BIGINT, picks BIGINT, first_pick STRUCT<picked_at: TIMESTAMP, lang: STRING, page_id: BIGINT>",
    key=("query_id",),
    merge=_merge_by_aggregates(picks=F.sum, first_pick=F.min),
)

_ACTIVITY_SCHEMA = (
    "caller_id BIGINT, first_at TIMESTAMP, last_at TIMESTAMP, requests BIGINT"
)

CALLER_ACTIVITY = Table(
    "caller_activity", f"{_ACTIVITY_SCHEMA}, slot BIGINT, query_text STRING"
)

SESSIONS = Table(
    "sessions",
    f"{_ACTIVITY_SCHEMA}, distinct_texts BIGINT",
    key=("caller_id", "first_at"),
    live="requests IS NOT NULL",
)

# Links between main wikis, with source and target titles to support lookups in either direction.
AUDITED_LINKS = Table(
    "audited_links",
    f"{schemas.LINKS_SCHEMA}, source_title STRING, namespace_id INT, target_key STRING, {_LINEAGE_SCHEMA}",
    key=(*schemas.LINK_KEY, "source_title"),
    merge=_merge_latest_records,
    live="target_title IS NOT NULL",
)

DEAD_TITLES = Table(
    "dead_titles",
    "source_lang STRING, target_lang STRING, source_title STRING, dead BOOLEAN",
    key=("source_lang", "target_lang", "source_title"),
    live="dead",
)

# Tables that merges and streams append to, each in the layout used for compaction.
UPDATED_TABLES = (
    PAGES,
    LINKS_BY_PAIR,
    DUMP_LEDGER,
    TRANSLATIONS,
    REJECTED_LINK_CHANGES,
    REJECTED_PAGE_CHANGES,
    TITLE_INDEX.documents,
    TITLE_INDEX.postings,
    TITLE_INDEX.vocabulary,
    *SEARCH_AIDS.values(),
    PLAIN_TITLE_INDEX.documents,
    PLAIN_TITLE_INDEX.postings,
    PLAIN_TITLE_INDEX.vocabulary,
    LINK_TITLE_INDEX.documents,
    LINK_TITLE_INDEX.postings,
    LINK_TITLE_INDEX.vocabulary,
    LINK_BIGRAM_INDEX.documents,
    LINK_BIGRAM_INDEX.postings,
    LINK_BIGRAM_INDEX.vocabulary,
    COMBINED_INDEX.documents,
    COMBINED_INDEX.postings,
    COMBINED_INDEX.vocabulary,
    PER_FIELD_INDEX.documents,
    PER_FIELD_INDEX.postings,
    PER_FIELD_INDEX.vocabulary,
    ANSWERS,
    HOURLY_REQUESTS,
    REQUEST_PICKS,
    CALLER_ACTIVITY,
    SESSIONS,
    AUDITED_LINKS,
    DEAD_TITLES,
)
