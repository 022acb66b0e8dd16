"""Tests that the store's indexes and translations match a full rebuild after any job that writes pages or links."""

import shutil
from functools import partial

import pytest

from tests import small_wiki
from tests.support import assert_same_index, at, create_df, rows
from titlebridge.operators import indexing
from titlebridge.operators.translations import translation_documents
from titlebridge.plans import indexes, ingest
from titlebridge.plans.derived import refresh_derived_tables
from titlebridge.scratch import run_concurrently, materialize
from titlebridge.sources import schemas
from titlebridge.sources.store import Store
from titlebridge.sources.tables import (
    LINKS,
    PAGES,
    TRANSLATIONS,
)

NEWER_PAGES = [("sk", 15, 0, "Rieka_rieka", False, 1), ("sk", 900, 0, "Nová", False, 1)]
NEWER_LINKS = [("sk", 15, "en", "River"), ("sk", 900, "nan", "New")]


@pytest.fixture(scope="module")
def filled_folder(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("filled"))
    with store.transaction():
        pages_df = store.replace(
            PAGES, create_df(spark, schemas.PAGES_SCHEMA, small_wiki.PAGES)
        )
        links_df = store.replace(
            LINKS, create_df(spark, schemas.LINKS_SCHEMA, small_wiki.LINKS)
        )
        store.replace(TRANSLATIONS, translation_documents(pages_df, links_df))
        indexes.build_title_index(store, pages_df)
        indexes.build_translation_index(
            store, indexing.build_translation_documents(pages_df, links_df)
        )
    return store.root


@pytest.fixture
def filled(spark, filled_folder, tmp_path):
    return Store(spark, shutil.copytree(filled_folder, tmp_path / "filled"))


def assert_index_up_to_date(store):
    pages_df = store.read(PAGES)
    links_df = store.read(LINKS)
    expected_title_index = indexing.index_titles(
        indexing.build_title_documents(pages_df)
    )
    expected_translation_index = indexing.index_translations(
        materialize(indexing.build_translation_documents(pages_df, links_df))
    )
    run_concurrently(
        store.spark,
        partial(
            assert_same_index, indexes.open_title_index(store), expected_title_index
        ),
        partial(
            assert_same_index,
            indexes.open_translation_index(store),
            expected_translation_index,
        ),
    )
    assert rows(store.read(TRANSLATIONS)) == rows(
        expected_translation_index.documents, *TRANSLATIONS.columns
    )


@pytest.mark.parametrize(
    "load",
    [
        partial(ingest.load_dumps, links_only=True),
        partial(ingest.load_dumps, combined_index=True, replace_index=True),
        ingest.resume_load,
    ],
    ids=["links_only", "combined", "resumed"],
)
def test_load_incrementally_updates_derived_tables_it_does_not_rebuild(
    filled, tmp_path, load
):
    load(filled, small_wiki.write_dumps(tmp_path / "newer", NEWER_PAGES, NEWER_LINKS))
    assert_index_up_to_date(filled)


def test_partial_refresh_keeps_other_wikis_indexed(filled):
    assert [
        changes_df.count()
        for changes_df in refresh_derived_tables(filled, main_langs=["fi"]).values()
    ] == [0, 0, 0]
