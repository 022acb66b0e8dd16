"""Probabilistic sketches and approximate aggregations that summarize large tables with bounded error."""

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.text import COMBINED_ANALYZER
from titlebridge.functions.titles import title_key
from titlebridge.languages import LANG_PAIR_COLUMNS
from titlebridge.operators.translations import SOURCE_PAGE_KEY, select_as_source_pages
from titlebridge.scratch import materialize

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

# 21 bits per title, for a false positive rate of about 1 in 5,000.
_BLOOM_WORDS_PER_BLOCK = 8
_TITLES_PER_BLOCK = 24

_TERMS_BEFORE_SHRINKING = 1_000_000
_TERM_COUNTS_SCHEMA = pa.schema(
    {"target_lang": pa.string(), "term": pa.string(), "occurrences": pa.int64()}
)


def build_title_sketches(links: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of link titles for each language pair, along with the exact link count."""
    links_by_pair = links.where(F.col("target_title") != "").groupBy(*LANG_PAIR_COLUMNS)
    return links_by_pair.agg(
        F.count("*").alias("links"),
        F.hll_sketch_agg("target_title", _HLL_PRECISION).alias("sketch"),
    )


def distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct title count per target language by merging sketches from :func:`build_title_sketches`."""
    return sketches.groupBy("target_lang").agg(
        F.sum("links").alias("links"),
        F.count("source_lang").alias("source_wikis"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_titles"),
    )


def _sum_counts(counts: list[pa.Table], *key: str) -> pa.Table:
    summed = (
        pa.concat_tables(counts)
        .group_by(key, use_threads=False)
        .aggregate([("occurrences", "sum")])
    )
    return summed.rename_columns({"occurrences_sum": "occurrences"})


def _merge_and_prune_counts(counts: list[pa.Table], counters: int) -> pa.Table:
    """Merge term counts and keep the top ``counters`` per language, each decremented by the largest pruned count."""
    merged = _sum_counts(counts, "target_lang", "term")
    lang_ids = (
        merged["target_lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    occurrences = merged["occurrences"].to_pandas()
    is_pruned = (
        occurrences.groupby(lang_ids).rank(method="first", ascending=False) > counters
    )
    decremented = (
        occurrences - occurrences.where(is_pruned, 0).groupby(lang_ids).transform("max")
    ).to_numpy()
    return (
        merged.drop_columns("occurrences")
        .append_column("occurrences", [decremented])
        .filter(decremented > 0)
    )


def _summarise_terms(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries summary per language. A row with a null term holds the language's exact total."""
    counts, totals = [], []
    for batch in batches:
        counts.append(pa.table(batch).cast(_TERM_COUNTS_SCHEMA))
        totals = [
            _sum_counts([*totals, counts[-1].drop_columns("term")], "target_lang")
        ]
        if sum(map(len, counts[1:])) > _TERMS_BEFORE_SHRINKING:
            counts = [_merge_and_prune_counts(counts, counters)]
    for total in totals:
        yield from _merge_and_prune_counts(counts, counters).to_batches()
        yield from total.add_column(
            1, "term", pa.nulls(len(total), pa.string())
        ).to_batches()


def estimate_frequent_terms(
    links: DataFrame, min_support: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: terms with a relative frequency of at least ``min_support`` in a language's link titles.

    No term below ``min_support - max_error`` is returned. Each task shuffles at most ``1 / max_error`` counters per
    language, regardless of vocabulary size. Counts are underestimated by at most ``max_error`` of the total
    (Agarwal et al., Mergeable Summaries, 2012).
    """
    terms = links.select(
        "target_lang", F.explode(COMBINED_ANALYZER.terms("target_title")).alias("term")
    )
    summaries = terms.withColumn("occurrences", F.lit(1)).mapInArrow(
        partial(_summarise_terms, int(1 / max_error)),
        "target_lang STRING, term STRING, occurrences BIGINT",
    )
    counts = materialize(
        summaries.groupBy("target_lang", "term").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    totals = counts.where(F.col("term").isNull()).select(
        "target_lang", F.col("occurrences").alias("total_terms")
    )
    is_frequent = F.col("occurrences") >= (min_support - max_error) * F.col(
        "total_terms"
    )
    return (
        counts.where(F.col("term").isNotNull())
        .join(totals, "target_lang")
        .where(is_frequent)
    )


def estimate_link_count_percentiles(
    pages: DataFrame, links: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of links per page, by wiki and namespace.

    Each result is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    degrees = links.groupBy(*SOURCE_PAGE_KEY).agg(F.count("*").alias("degree"))
    all_pages = (
        select_as_source_pages(pages, "namespace_id")
        .join(degrees, SOURCE_PAGE_KEY, "left")
        .fillna(0, ["degree"])
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "degree", [percentile / 100 for percentile in percentiles], accuracy
    )
    return all_pages.groupBy(F.col("source_lang").alias("lang"), "namespace_id").agg(
        F.count("*").alias("pages"),
        F.max("degree").alias("max_links"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def _bloom_block(title_col: str) -> Column:
    return F.pmod(F.xxhash64(title_col), F.col("blocks")).alias("block")


def _bloom_bit_mask(title_col: str, word: int) -> Column:
    """Return a title's single-bit mask for one word of its block. Six bits of a second hash select the position."""
    bit_position = (
        F.shiftright(F.xxhash64(title_col, F.lit("bits")), 6 * word)
        .bitwiseAND(63)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def title_filter(pages: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of each wiki's titles, with one row per 512-bit block.

    The filter is a DataFrame, so it is built and probed in parallel and never has to fit on one machine.
    """
    block_counts = materialize(
        pages.groupBy("lang").agg(
            F.ceil(F.count("*") / _TITLES_PER_BLOCK).alias("blocks")
        )
    )
    words = (
        F.bit_or(_bloom_bit_mask("title", word)).alias(f"word_{word}")
        for word in range(_BLOOM_WORDS_PER_BLOCK)
    )
    return (
        pages.join(block_counts, "lang")
        .groupBy("lang", "blocks", _bloom_block("title"))
        .agg(*words)
    )


def find_missing_targets(links: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return link targets that are definitely absent according to :func:`title_filter`, with their link counts."""
    blocks = bloom_filter.withColumnRenamed("lang", "target_lang")
    targets = (
        links.where(F.col("target_title") != "")
        .join(
            materialize(blocks.select("target_lang", "blocks").distinct()),
            "target_lang",
        )
        .groupBy("target_lang", "blocks", title_key("target_title").alias("title_key"))
        .agg(F.count("*").alias("links"))
    )
    bits_set = (
        F.col(f"word_{word}").bitwiseAND(_bloom_bit_mask("title_key", word)) != 0
        for word in range(_BLOOM_WORDS_PER_BLOCK)
    )
    probed = targets.select("*", _bloom_block("title_key")).join(
        blocks, ["target_lang", "blocks", "block"], "left"
    )
    return probed.where(~reduce(and_, bits_set).eqNullSafe(True)).select(
        "target_lang", "title_key", "links"
    )
