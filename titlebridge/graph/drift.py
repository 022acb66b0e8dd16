"""Measure how pages drift under repeated round-trip translation.

A round trip maps each page to at most one page, so the trips form chains that either terminate or enter a cycle. Both
are resolved by pointer doubling: a chain of n trips takes about log2(n) joins, over only the few pages that drift.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.titles import in_content_namespace
from titlebridge.languages import (
    MAIN_LANGS,
    LANG_PAIR_COLUMNS,
    Langs,
    swap_language_pair,
)
from titlebridge.operators.backlinks import audited_links
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.scratch import materialize, materialize_with_metrics

_PAGE_KEY = [*LANG_PAIR_COLUMNS, "page_id"]
_REACHED_KEY = [*LANG_PAIR_COLUMNS, "reached"]


def _compute_round_trips(
    pages: DataFrame, links: DataFrame, main_langs: Langs
) -> DataFrame:
    """Return each linked page with the page ``reached`` after one round trip, or null if the trip fails."""
    content_pages = pages.filter(in_content_namespace())
    by_title = content_pages.groupBy(
        F.col("lang").alias("target_lang"), F.col("title").alias("target_key")
    )
    forward_links = (
        audited_links(content_pages, links, main_langs)
        .join(
            prepare_for_skew_join(by_title.agg(F.min("page_id").alias("abroad"))),
            ["target_lang", "target_key"],
            "left",
        )
        .select(*_PAGE_KEY, "abroad")
    )
    backlinks = swap_language_pair(forward_links).toDF(
        *LANG_PAIR_COLUMNS, "abroad", "reached"
    )
    return forward_links.join(backlinks, [*LANG_PAIR_COLUMNS, "abroad"], "left").select(
        *_PAGE_KEY, "reached"
    )


def _join_next_jump(jumps: DataFrame, value_col: str, how: str) -> DataFrame:
    """Self-join each jump to the jump that starts at its ``reached`` page."""
    next_jumps = jumps.select(*_PAGE_KEY, "reached", value_col).toDF(
        *_REACHED_KEY, "onward", f"onward_{value_col}"
    )
    return jumps.join(next_jumps, _REACHED_KEY, how)


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return the pages on cycles, each labeled with the smallest page id in its cycle (``ring``).

    Pages with no predecessor or no successor are pruned until the remaining jumps form a permutation.
    """
    jumps = edges.withColumn("ring", F.col("page_id"))
    previous_count = None
    while True:
        jump_targets = jumps.select(*_REACHED_KEY).toDF(*_PAGE_KEY).distinct()
        doubled = (
            _join_next_jump(jumps, "ring", "inner")
            .join(jump_targets, _PAGE_KEY, "left_semi")
            .select(
                *_PAGE_KEY,
                F.col("onward").alias("reached"),
                F.least("ring", "onward_ring").alias("ring"),
                (F.col("onward_ring") < F.col("ring")).alias("renamed"),
            )
        )
        jumps, remaining_count, relabeled_count = materialize_with_metrics(
            doubled, F.count("*"), F.count_if("renamed")
        )
        if not relabeled_count and remaining_count in (0, previous_count):
            return jumps.select(*_PAGE_KEY, "ring")
        previous_count = remaining_count


def _find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return the last page ``reached`` from each page and the number of ``trips`` to it; ``edges`` must be acyclic."""
    jumps = edges.withColumn("trips", F.lit(1))
    any_extended = True
    while any_extended:
        doubled = _join_next_jump(jumps, "trips", "left").select(
            *_PAGE_KEY,
            F.coalesce("onward", "reached").alias("reached"),
            (F.col("trips") + F.coalesce("onward_trips", F.lit(0))).alias("trips"),
            F.col("onward").isNotNull().alias("extended"),
        )
        jumps, any_extended = materialize_with_metrics(doubled, F.count_if("extended"))
    return jumps.drop("extended")


def round_trip_drift(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return the ``outcome``, number of pages ``visited`` and last new page for each language pair and linked page.

    The outcome is ``stable``, ``drifted`` (to another page that is stable), ``cycle`` or ``lost``.
    """
    round_trips = materialize(_compute_round_trips(pages, links, main_langs))
    drift_edges = round_trips.filter(F.col("reached") != F.col("page_id"))
    cycles = _find_cycles(drift_edges)
    chain_ends = _find_chain_ends(drift_edges.join(cycles, _PAGE_KEY, "left_anti"))

    # For a path that enters a cycle, the last new page is the entry page's predecessor on that cycle.
    cycle_sizes = cycles.groupBy(*LANG_PAIR_COLUMNS, "ring").agg(
        F.count("*").alias("ring_size")
    )
    cycle_entries = drift_edges.join(cycles, _PAGE_KEY).join(
        prepare_for_skew_join(cycle_sizes), [*LANG_PAIR_COLUMNS, "ring"]
    )
    cycle_entries = cycle_entries.select(
        *_REACHED_KEY, "ring_size", F.col("page_id").alias("last_on_ring")
    )
    stable_pages = round_trips.filter(F.col("reached") == F.col("page_id")).select(
        *_REACHED_KEY, F.lit(True).alias("rests")
    )

    outcome = (
        F.when(F.col("ring_size").isNotNull(), "cycle")
        .when(F.col("rests").isNull(), "lost")
        .when(F.col("trips") == 0, "stable")
        .otherwise("drifted")
    )
    return (
        round_trips.drop("reached")
        .join(chain_ends, _PAGE_KEY, "left")
        .withColumns(
            {
                "reached": F.coalesce("reached", "page_id"),
                "trips": F.coalesce("trips", F.lit(0)),
            }
        )
        .join(cycle_entries, _REACHED_KEY, "left")
        .join(stable_pages, _REACHED_KEY, "left")
        .select(
            *_PAGE_KEY,
            outcome.alias("outcome"),
            (F.col("trips") + F.coalesce("ring_size", F.lit(1)))
            .cast("int")
            .alias("visited"),
            F.coalesce("last_on_ring", "reached").alias("last_page_id"),
        )
    )
