"""Check that the physical layout of stored tables avoids shuffles and enables data skipping."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, rows, create_duckdb_connection
from titlebridge.operators import matching, search
from titlebridge.operators.backlinks import audited_links
from titlebridge.operators.deletions import find_similar_terms
from titlebridge.operators.joins import materialize_with_stats
from titlebridge.operators.translations import translation_documents
from titlebridge.plans.colocation import (
    colocate,
    list_obsolete_copies,
    read_pages_and_links,
)
from titlebridge.plans.indexes import build_title_index
from titlebridge.queries.workspace import create_scratch_store
from titlebridge.session import configure_session
from titlebridge.sources import schemas
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.store import Store
from titlebridge.sources.tables import DELETIONS, LINKS, PAGES, ROTATIONS

SINGLE_EDIT = [(1, "cs", 1, "zz", "set", "Edited", at(), at())]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_scanned_fraction(df, table):
    """Execute `df` and return the fraction of the stored table's rows that its Parquet scans output."""
    assert df.collect()
    leaves = get_executed_plan(df).collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    table_scans = [
        scan
        for scan in scans
        if set(scan.relation().inputFiles()) == set(table.inputFiles())
    ]
    return (
        sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)
        / table.count()
    )


@pytest.fixture(scope="module")
def index(spark):
    """Build an index of 60,000 synthetic titles, with AQE disabled so that plans do not change at runtime."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    title = F.format_string("wiki_a%d_b%d", F.col("id") % 9973, F.col("id") % 5003)
    pages = (
        session.range(60_000, numPartitions=8)
        .select(F.lit("cs"), "id", title)
        .toDF("lang", "page_id", "title")
    )
    return build_title_index(
        create_scratch_store(session), pages, aids=[DELETIONS, ROTATIONS]
    )


def test_index_files_are_range_partitioned_with_bloom_filters_and_split_hot_term(
    index, odd_folder
):
    posting_files = [file.removeprefix("file:") for file in index.postings.inputFiles()]
    term_ranges = sorted(
        (terms[0], terms[-1])
        for terms in (pq.read_table(file)["term"].to_pylist() for file in posting_files)
    )
    assert len(term_ranges) == 8 and all(
        earlier[1] <= later[0] for earlier, later in zip(term_ranges, term_ranges[1:])
    )
    assert [last for _, last in term_ranges].count("wiki") > 1
    rotation_files = [
        file.removeprefix("file:") for file in index.rotations.inputFiles()
    ]
    bloom_filter_sql = "SELECT bool_and(bloom_filter_length > 0) FROM parquet_metadata(?) WHERE path_in_schema = 'rotation'"
    assert create_duckdb_connection(odd_folder).execute(
        bloom_filter_sql, [rotation_files]
    ).fetchone() == (True,)


def test_small_batch_scans_small_fraction_of_postings(index):
    requests = [
        (query_id, text, "cs")
        for query_id, text in enumerate(["a1 wiki", "a5000", "b77 wiki", "b4999"])
    ]
    searches = search.prepare_title_searches(
        create_df(index.postings.sparkSession, schemas.REQUESTS_SCHEMA, requests), index
    )
    assert (
        0
        < get_scanned_fraction(
            matching.match_all_terms(searches, index), index.postings
        )
        < 0.07
    )


def test_term_lookup_scans_small_fraction_of_vocabulary(index):
    query_terms = materialize_with_stats(
        create_df(
            index.postings.sparkSession,
            "term STRING",
            [("a5000",), ("a5001",), ("absent",)],
        )
    )
    assert (
        0
        < get_scanned_fraction(
            index.fetch(query_terms, index.vocabulary, ["term"]), index.vocabulary
        )
        < 0.3
    )


def test_fuzzy_and_wildcard_lookups_scan_small_fraction_of_their_tables(index):
    queries = create_df(
        index.postings.sparkSession, "source_lang STRING, text STRING", [("cs", "a12x")]
    )
    assert (
        0
        < get_scanned_fraction(
            find_similar_terms(queries, index.deletions), index.deletions
        )
        < 0.15
    )
    prefixes = materialize_with_stats(
        create_df(queries.sparkSession, "key STRING", [("123 ",), ("77 b",)])
    )
    assert (
        0
        < get_scanned_fraction(
            prefixes.skip_to_prefixes(index.rotations, "rotation", "key"),
            index.rotations,
        )
        < 0.1
    )


@pytest.mark.parametrize("join", [translation_documents, audited_links])
def test_colocated_pages_and_links_join_without_shuffle(
    crowded_spark, odd_folder, join
):
    wiki = InputTables(crowded_spark, odd_folder).wiki()
    store = create_scratch_store(crowded_spark, dict(zip((PAGES, LINKS), wiki)))
    colocate(store, buckets=5)
    # Simulate a new Spark application, which would start with an empty catalog.
    for table in crowded_spark.catalog.listTables(pattern="titlebridge_*"):
        crowded_spark.sql(f"DROP TABLE {table.name}")
    joined = join(*read_pages_and_links(Store(crowded_spark, store.root)))
    assert "Exchange" in str(get_executed_plan(join(*wiki))) and "Exchange" not in str(
        get_executed_plan(joined)
    )
    assert rows(joined) == rows(join(*wiki))


def test_reload_invalidates_colocated_copy(spark, odd_folder):
    pages, links = InputTables(spark, odd_folder).wiki()
    store = create_scratch_store(spark, {PAGES: pages, LINKS: links})
    colocate(store, buckets=2)
    with store.transaction():
        store.replace_partitions(
            LINKS, create_df(spark, schemas.LINKS_SCHEMA, [("cs", 1, "en", "Only")])
        )
    assert rows(
        read_pages_and_links(store)[1].filter("source_lang = 'cs'"), "target_title"
    ) == [("Only",)]
    assert len(list_obsolete_copies(store)) == 1
