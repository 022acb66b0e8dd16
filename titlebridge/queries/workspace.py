"""Helpers that set up the stores and indexes used by queries."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from titlebridge.functions.text import Analyzer
from titlebridge.operators import indexing
from titlebridge.operators.indexing import COMBINED_FIELDS, Index
from titlebridge.plans import indexes
from titlebridge.scratch import run_concurrently, materialize, new_scratch_path
from titlebridge.session import repartition_for_parallelism
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.store import Store, Table
from titlebridge.sources.tables import LINKS, PAGES


def create_scratch_store(
    spark: SparkSession, initial_tables: Mapping[Table, DataFrame] | None = None
) -> Store:
    """Create a store in a scratch directory, populated with the given tables."""
    store = Store(spark, new_scratch_path(spark, "store"))
    if initial_tables:
        with store.transaction():
            run_concurrently(
                spark,
                *(
                    partial(store.replace, table, df)
                    for table, df in initial_tables.items()
                )
            )
    return store


def create_title_index_store(inputs: InputTables, *aux_tables: Table) -> Store:
    """Create a scratch store with the pages, their title index and the given auxiliary search tables."""
    store = create_scratch_store(inputs.spark)
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(PAGES, inputs.pages()),
            lambda: indexes.build_title_index(
                store, inputs.pages(spread=True), aids=aux_tables
            ),
        )
    return store


def analysed_translations(
    inputs: InputTables, fields: Mapping[str, Analyzer] = COMBINED_FIELDS
) -> DataFrame:
    """Return all input translations with both titles tokenized. The join reuses the repartition shuffle."""
    pages = repartition_for_parallelism(inputs.pages(), "lang", "page_id")
    links = repartition_for_parallelism(inputs.links(), "source_lang", "page_id")
    return indexing.build_translation_documents(pages, links, fields=fields)


def create_combined_index_store(inputs: InputTables) -> Store:
    """Create a scratch store with the pages, the links and their combined index."""
    store = create_scratch_store(inputs.spark)
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(PAGES, inputs.pages()),
            lambda: store.replace(LINKS, inputs.links()),
            lambda: indexes.build_translation_index(
                store, analysed_translations(inputs)
            ),
        )
    return store


def create_stored_title_index(inputs: InputTables, *aux_tables: Table) -> Index:
    """Write the full title index and the given auxiliary search tables to a new store, and open the stored index."""
    return indexes.build_title_index(
        create_scratch_store(inputs.spark), inputs.pages(spread=True), aids=aux_tables
    )


def create_stored_combined_index(inputs: InputTables) -> Index:
    """Write the full combined index to a new store and open the stored index."""
    return indexes.build_translation_index(
        create_scratch_store(inputs.spark), analysed_translations(inputs)
    )


def title_index(inputs: InputTables) -> Index:
    """Build a single-use title index. Only the analysed titles are materialized; the rest is computed lazily."""
    return indexing.index_titles(
        materialize(indexing.build_title_documents(inputs.pages(spread=True)))
    )


def combined_index(inputs: InputTables) -> Index:
    """Build a single-use combined index, like :func:`title_index`."""
    return indexing.index_translations(materialize(analysed_translations(inputs)))
