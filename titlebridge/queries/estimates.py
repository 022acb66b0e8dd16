"""Approximate queries that trade a bounded error for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from titlebridge.operators import similarity, sketches
from titlebridge.operators.dumps import parse_links
from titlebridge.scratch import new_scratch_path
from titlebridge.sources.inputs import InputTables
from titlebridge.sources.outputs import publish


def approx_distinct_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct link target titles per language.

    One HyperLogLog sketch is stored per language pair, so a reloaded wiki can be merged in without rescanning the
    others.
    """
    title_sketches = publish(
        sketches.build_title_sketches(InputTables(spark, sf_dir).links()),
        new_scratch_path(spark, "sketches"),
    )
    return sketches.distinct_titles(title_sketches)


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the terms with a frequency of at least 1% in a language's link titles, with near-exact counts.

    These are candidate stop words and namespace names, found without shuffling the vocabulary.
    """
    return sketches.estimate_frequent_terms(
        InputTables(spark, sf_dir).links(spread=True)
    )


def approx_links_per_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile and maximum number of links per page, by wiki and namespace.

    A mean would be misleading because the data is skewed: a few pages have hundreds of links and most have none.
    """
    return sketches.estimate_link_count_percentiles(*InputTables(spark, sf_dir).wiki())


def approx_dangling_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing targets in new link dumps with a quick check against a stored Bloom filter of the titles.

    Existing titles are never flagged, but Bloom filter false positives let a few missing ones go undetected.
    """
    inputs = InputTables(spark, sf_dir)
    bloom_filter = publish(
        sketches.title_filter(inputs.pages()), new_scratch_path(spark, "title-filter")
    )
    return sketches.find_missing_targets(parse_links(inputs.dump_lines()), bloom_filter)


def approx_similar_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unlinked articles in two main wikis whose titles share at least half of their character trigrams.

    Names are spelled similarly in many languages, so these are candidates for missing links.
    """
    return similarity.find_similar_unlinked_titles(*InputTables(spark, sf_dir).wiki())
