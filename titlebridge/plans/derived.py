"""Incremental refresh of the tables derived from a store's pages and links: the indexes and the translations.

Each derived table is diffed against the current pages and links, and only the changed documents are analysed and
written. The documents to remove are read from the index itself, so a refresh also repairs a stale index and is
idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.text import TITLE_ANALYZER, Analyzer
from titlebridge.languages import (
    MAIN_LANGS,
    LANG_PAIR_COLUMNS,
    Langs,
    is_target_language_in,
)
from titlebridge.operators import changes, indexing
from titlebridge.operators.indexing import (
    ACCENTED_TRANSLATION_FIELDS,
    COMBINED_FIELDS,
    Index,
)
from titlebridge.operators.joins import materialize_with_stats
from titlebridge.operators.translations import translation_documents
from titlebridge.operators.unicode_forms import PLAIN_TITLE_ANALYZER
from titlebridge.plans.indexes import get_index_languages, open_title_index
from titlebridge.plans.search_aids import refresh_search_aids
from titlebridge.scratch import run_concurrently, materialize
from titlebridge.sources.schemas import LINK_KEY, PAGE_KEY
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import (
    COMBINED_INDEX,
    LINKS,
    PAGES,
    PER_FIELD_INDEX,
    PLAIN_TITLE_INDEX,
    SEARCH_AIDS,
    TITLE_INDEX,
    TRANSLATIONS,
    IndexTables,
)

LINK_DERIVED_TABLES = (
    COMBINED_INDEX.documents,
    PER_FIELD_INDEX.documents,
    TRANSLATIONS,
)
PAGE_DERIVED_TABLES = (
    TITLE_INDEX.documents,
    PLAIN_TITLE_INDEX.documents,
    *LINK_DERIVED_TABLES,
)

_TITLE_COLUMNS = ["original_title", "translated"]
_CHANGE_KINDS = ("insert", "delete", "update")

# Reads the rows of a stored table that a refresh needs to diff, filtered to the given wikis.
_TableReader = Callable[[Table, Langs], DataFrame]


def replace_rows(
    store: Store, table: Table, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Upsert ``new_rows`` and delete the ``old_rows`` whose keys are not among them."""
    store.add(
        table, old_rows.select(*table.key).join(new_rows, list(table.key), "full")
    )


def _negate_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: -F.col(name) for name in columns})


def update_index(
    store: Store, tables: IndexTables, build_index: Callable[[str], Index]
) -> None:
    """Update a stored index by removing the entries of ``build_index("old")`` and adding ``build_index("new")``."""
    old_index = build_index("old")
    new_index = build_index("new")
    vocabulary_delta = new_index.vocabulary.unionByName(
        _negate_columns(old_index.vocabulary, "df", "cf")
    )
    corpus_delta = new_index.corpus.unionByName(
        _negate_columns(old_index.corpus, "documents", "total_terms")
    )
    corpus = indexing.aggregate_corpus_stats(
        store.read(tables.corpus).unionByName(corpus_delta), new_index.collection
    )
    vocabulary_delta, *_ = run_concurrently(
        store.spark,
        lambda: store.add(tables.vocabulary, vocabulary_delta),
        lambda: replace_rows(
            store, tables.documents, old_index.documents, new_index.documents
        ),
        lambda: replace_rows(
            store, tables.postings, old_index.postings, new_index.postings
        ),
        lambda: store.replace(tables.corpus, corpus),
    )
    if tables == TITLE_INDEX and any(map(store.holds, SEARCH_AIDS.values())):
        refresh_search_aids(store, open_title_index(store), vocabulary_delta)


def _refresh_title_index(
    tables: IndexTables,
    analyzer: Analyzer,
    store: Store,
    read: _TableReader,
    main_langs: Langs,
) -> DataFrame:
    old_documents = read(tables.documents, main_langs)
    new_documents = indexing.analyse_titles(read(PAGES, main_langs))
    diff = materialize(
        changes.diff_tables(
            old_documents, new_documents, PAGE_KEY, ["title"], _CHANGE_KINDS
        )
    )

    def build_index(side: str) -> Index:
        pages = diff.select(*PAGE_KEY, F.col(f"{side}_title").alias("title")).dropna()
        return indexing.index_titles(indexing.analyse_titles(pages, analyzer))

    update_index(store, tables, build_index)
    return diff


def _diff_translations(
    table: Table,
    read: _TableReader,
    source_langs: Langs,
    target_langs: Langs | None = None,
) -> DataFrame:
    new_documents = translation_documents(
        read(PAGES, source_langs),
        read(LINKS, source_langs).filter(is_target_language_in(target_langs)),
        source_langs,
    )
    return materialize(
        changes.diff_tables(
            read(table, source_langs),
            new_documents,
            LINK_KEY,
            _TITLE_COLUMNS,
            _CHANGE_KINDS,
        )
    )


def _select_diff_side(side: str, diff: DataFrame, *columns: str) -> DataFrame:
    return diff.select(
        *LANG_PAIR_COLUMNS,
        "page_id",
        *columns,
        *(F.col(f"{side}_{name}").alias(name) for name in _TITLE_COLUMNS),
    )


def _refresh_translation_index(
    tables: IndexTables,
    fields: Mapping[str, Analyzer],
    store: Store,
    read: _TableReader,
    main_langs: Langs,
) -> DataFrame:
    diff = _diff_translations(
        tables.documents, read, *(get_index_languages(store, tables) or [main_langs])
    )

    def build_index(side: str) -> Index:
        translations = _select_diff_side(side, diff).dropna()
        return indexing.index_translations(
            indexing.analyse_translations(translations, fields)
        )

    update_index(store, tables, build_index)
    return diff


def _refresh_translations(
    store: Store, read: _TableReader, main_langs: Langs
) -> DataFrame:
    changed_rows = _select_diff_side(
        "new", _diff_translations(TRANSLATIONS, read, main_langs), "change_kind"
    )
    store.add(TRANSLATIONS, changed_rows.drop("change_kind"))
    return changed_rows


_REFRESH_HANDLERS = {
    TITLE_INDEX.documents: partial(_refresh_title_index, TITLE_INDEX, TITLE_ANALYZER),
    PLAIN_TITLE_INDEX.documents: partial(
        _refresh_title_index, PLAIN_TITLE_INDEX, PLAIN_TITLE_ANALYZER
    ),
    COMBINED_INDEX.documents: partial(
        _refresh_translation_index, COMBINED_INDEX, COMBINED_FIELDS
    ),
    PER_FIELD_INDEX.documents: partial(
        _refresh_translation_index, PER_FIELD_INDEX, ACCENTED_TRANSLATION_FIELDS
    ),
    TRANSLATIONS: _refresh_translations,
}


def refresh_derived_tables(
    store: Store,
    changed_pages: DataFrame | None = None,
    main_langs: Langs = MAIN_LANGS,
    tables: Sequence[Table] = PAGE_DERIVED_TABLES,
) -> dict[Table, DataFrame]:
    """Refresh the ``tables`` that exist in the store and return the changed documents of each.

    Args:
        changed_pages: keys (two columns: wiki and page id) of the pages whose rows or links were written. Only these
            pages are diffed; if omitted, all pages are.
        main_langs: the wikis to diff. Rows derived from other wikis are left unchanged. An index built for specific
            languages is diffed over those languages instead.
        tables: the derived tables to refresh. An index is identified by its documents table.
    """

    def read(table: Table, langs: Langs) -> DataFrame:
        lang_column, page_id_column, *_ = table.key
        df = (
            store.lookup(
                table,
                replace(
                    page_keys, rows=page_keys.rows.toDF(lang_column, page_id_column)
                ),
            )
            if page_keys
            else store.read(table)
        )
        return df.filter(F.col(lang_column).isin(*langs))

    with store.transaction():
        existing_tables = [table for table in tables if store.holds(table)]
        page_keys = (
            materialize_with_stats(changed_pages.distinct())
            if existing_tables and changed_pages is not None
            else None
        )
        refresh_jobs = [
            partial(_REFRESH_HANDLERS[table], store, read, main_langs)
            for table in existing_tables
        ]
        return dict(zip(existing_tables, run_concurrently(store.spark, *refresh_jobs)))
