"""Build indexes in a store and open them for reading."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from titlebridge.functions.literals import literal_table
from titlebridge.functions.scripts import PLAIN_ANALYZER
from titlebridge.languages import MAIN_LANGS, Langs, is_target_language_in
from titlebridge.operators import indexing
from titlebridge.operators.indexing import TITLE_SCOPE, TRANSLATION_SCOPE, Index
from titlebridge.operators.unicode_forms import PLAIN_TITLE_ANALYZER
from titlebridge.plans.colocation import read_pages_and_links
from titlebridge.plans.search_aids import build_search_aids
from titlebridge.scratch import run_concurrently
from titlebridge.session import reading_in_pieces
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import (
    COMBINED_INDEX,
    INVERTED_BYTES_PER_TASK,
    PLAIN_TITLE_INDEX,
    SEARCH_AIDS,
    TITLE_INDEX,
    IndexTables,
)


def open_index(
    store: Store, tables: IndexTables, scope: Sequence[str], **index_kwargs
) -> Index:
    """Open the index stored in ``tables``, passing ``index_kwargs`` to the ``Index`` constructor."""
    index_tables = tables.documents, tables.postings, tables.vocabulary, tables.corpus
    return Index(*map(store.read, index_tables), scope, stored=True, **index_kwargs)


def open_title_index(store: Store) -> Index:
    """Open the stored title index with its search aids. Filtering it by ``lang`` reads only that language's files."""
    aids = {
        name: store.read(aid) for name, aid in SEARCH_AIDS.items() if store.holds(aid)
    }
    dictionaries = {
        name: SEARCH_AIDS[name] for name in ("deletions", "rotations") if name in aids
    }
    unmerged = {
        name: store.unmerged(table).filter(table.live)
        for name, table in dictionaries.items()
    }
    return open_index(store, TITLE_INDEX, TITLE_SCOPE, **aids, unmerged=unmerged)


def open_plain_title_index(store: Store) -> Index:
    """Open the stored index of plain (Unicode-normalised) titles, which also normalises search requests."""
    return open_index(store, PLAIN_TITLE_INDEX, TITLE_SCOPE, analyzer=PLAIN_ANALYZER)


def open_translation_index(store: Store, tables: IndexTables = COMBINED_INDEX) -> Index:
    """Open a stored translation index, by default the combined index."""
    return open_index(store, tables, TRANSLATION_SCOPE)


def write_inverted_index(
    store: Store, tables: IndexTables, index: Index, aids: Collection[Table] = ()
) -> None:
    """Write all tables of an index except its documents, within the caller's transaction."""
    run_concurrently(
        store.spark,
        lambda: store.replace(tables.postings, index.postings),
        lambda: build_search_aids(
            store,
            replace(
                index, vocabulary=store.replace(tables.vocabulary, index.vocabulary)
            ),
            aids,
        ),
        lambda: store.replace(tables.corpus, index.corpus),
    )


def build_title_index(
    store: Store,
    pages: DataFrame,
    main_langs: Langs = MAIN_LANGS,
    aids: Collection[Table] = (),
) -> Index:
    """Index the titles of the main languages, replacing any existing title index.

    Also builds the requested search ``aids`` and rebuilds existing ones; see :mod:`titlebridge.plans.search_aids`.
    """
    with store.transaction():
        documents = store.replace(
            TITLE_INDEX.documents, indexing.build_title_documents(pages, main_langs)
        )
        aids = {*aids, *filter(store.holds, SEARCH_AIDS.values())}
        write_inverted_index(store, TITLE_INDEX, indexing.index_titles(documents), aids)
    return open_title_index(store)


def build_plain_title_index(
    store: Store, pages: DataFrame, main_langs: Langs = MAIN_LANGS
) -> Index:
    """Index the Unicode-normalised titles of the main languages, replacing any existing plain title index."""
    with store.transaction():
        documents = indexing.build_title_documents(
            pages, main_langs, PLAIN_TITLE_ANALYZER
        )
        documents = store.replace(PLAIN_TITLE_INDEX.documents, documents)
        write_inverted_index(store, PLAIN_TITLE_INDEX, indexing.index_titles(documents))
    return open_plain_title_index(store)


def build_translation_index(
    store: Store, documents: DataFrame, tables: IndexTables = COMBINED_INDEX
) -> Index:
    """Index the output of :func:`~titlebridge.operators.indexing.build_translation_documents`, overwriting ``tables``.

    Raises:
        ValueError: if the documents have columns that are not in the index schema.
    """
    with store.transaction():
        documents = store.replace(tables.documents, documents)
        with reading_in_pieces(store.spark, INVERTED_BYTES_PER_TASK):
            write_inverted_index(store, tables, indexing.index_translations(documents))
        if store.holds(tables.languages):
            store.replace(
                tables.languages,
                literal_table(store.spark, [], tables.languages.schema),
            )
    return open_translation_index(store, tables)


def build_combined_index(
    store: Store, source_langs: Langs = MAIN_LANGS, target_langs: Langs | None = None
) -> Index:
    """Index the stored translations from ``source_langs`` into ``target_langs`` (all languages by default).

    Replaces any existing combined index. The language filter is stored with the index and applies to later refreshes.
    """
    lang_filter = {
        "source_langs": list(source_langs),
        "target_langs": target_langs and list(target_langs),
    }
    with store.transaction():
        pages, links = read_pages_and_links(store)
        documents = indexing.build_translation_documents(
            pages, links.filter(is_target_language_in(target_langs)), source_langs
        )
        index = build_translation_index(store, documents)
        store.replace(
            COMBINED_INDEX.languages,
            literal_table(store.spark, [lang_filter], COMBINED_INDEX.languages.schema),
        )
    return index


def get_index_languages(
    store: Store, tables: IndexTables
) -> tuple[Langs, Langs | None] | None:
    """Return the source and target languages of a translation index, or ``None`` if it has no language filter."""
    return (
        store.read(tables.languages).first() if store.holds(tables.languages) else None
    )
