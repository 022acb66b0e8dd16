"""Backlink audit: check which links between main wikis have a backlink.

A *path* is a link whose source page exists, paired with a page of the target wiki that has the link's title,
in any namespace. It is *working* if that page has any link to the source language. A source title is *dead* if it
has paths but none is working; the failing paths of other titles are *masked*.

Titles and links are many-to-many, so joining them fans out. Only :func:`trace_backlink_paths` enumerates the
paths, as its last step; everything else pre-aggregates page counts per title and multiplies the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.titles import (
    strip_title_prefix,
    display_title,
    in_content_namespace,
    is_article,
    title_key,
)
from titlebridge.languages import (
    MAIN_LANGS,
    LANG_PAIR_COLUMNS,
    Langs,
    is_language_pair_in,
    explode_other_languages,
    create_language_pair_df,
    swap_language_pair,
)
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.ranking import top_k_per_group
from titlebridge.operators.translations import select_as_source_pages, join_source_pages
from titlebridge.sources.schemas import LINK_KEY

AUDITED_TITLE_KEY = [*LANG_PAIR_COLUMNS, "source_title"]

_TARGET_JOIN_KEY = ["target_lang", "target_key"]


def audited_links(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return links between main wikis whose source is in ``pages``, adding ``source_title`` and ``target_key``."""
    main_links = links.filter(is_language_pair_in(main_langs))
    joined = join_source_pages(
        main_links, pages, F.col("title").alias("source_title"), "namespace_id"
    )
    return joined.withColumn("target_key", title_key("target_title"))


def _as_targets(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("lang").alias("target_lang"),
        F.col("title").alias("target_key"),
        F.col("page_id").alias("target_page_id"),
    )


def _as_backlinks(audited: DataFrame) -> DataFrame:
    """Swap source and target so that each audited link can be joined as a backlink from its source page."""
    return swap_language_pair(audited).select(
        *LANG_PAIR_COLUMNS,
        F.col("source_title").alias("target_key"),
        F.col("page_id").alias("target_page_id"),
        F.col("target_title").alias("back_title"),
    )


def compute_link_outcomes(
    audited: DataFrame, target_pages: DataFrame, target_links: DataFrame
) -> DataFrame:
    """Return :func:`compute_title_outcomes` for ``audited``, given the target pages and those pages' audited links."""
    target_counts = (
        _as_targets(target_pages)
        .groupBy(*_TARGET_JOIN_KEY)
        .agg(F.count("*").alias("found"))
    )
    backlink_counts = (
        _as_backlinks(target_links)
        .groupBy(*LANG_PAIR_COLUMNS, "target_key")
        .agg(F.count("*").alias("linking_back"))
    )
    link_counts = audited.groupBy(*AUDITED_TITLE_KEY, "target_key").agg(
        F.count("*").alias("links")
    )
    return (
        link_counts.join(prepare_for_skew_join(target_counts), _TARGET_JOIN_KEY)
        .join(
            prepare_for_skew_join(backlink_counts),
            [*LANG_PAIR_COLUMNS, "target_key"],
            "left",
        )
        .fillna(0, ["linking_back"])
        .groupBy(*AUDITED_TITLE_KEY)
        .agg(
            F.sum("links").alias("source_pages"),
            F.sum("found").alias("target_pages"),
            F.sum(F.col("links") * F.col("found")).alias("paths"),
            F.sum(F.col("links") * F.col("linking_back")).alias("working_paths"),
        )
        .withColumn("dead", F.col("working_paths") == 0)
    )


def compute_title_outcomes(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return page counts, path counts and a ``dead`` flag per language pair and source title that has paths."""
    audited = audited_links(pages, links, main_langs)
    return compute_link_outcomes(audited, pages, audited)


def dead_titles(outcomes: DataFrame) -> DataFrame:
    """Filter the output of :func:`compute_title_outcomes` to dead titles."""
    return outcomes.filter(F.col("dead")).select(
        *AUDITED_TITLE_KEY, "source_pages", "target_pages"
    )


def summarise_audit(outcomes: DataFrame, main_langs: Langs = MAIN_LANGS) -> DataFrame:
    """Count working paths, masked paths and dead titles for every ordered pair of main languages."""
    counts = outcomes.groupBy(*LANG_PAIR_COLUMNS).agg(
        F.sum("working_paths").alias("working_paths"),
        F.sum(F.when(~F.col("dead"), F.col("paths") - F.col("working_paths"))).alias(
            "masked_paths"
        ),
        F.count_if("dead").alias("dead_titles"),
    )
    return (
        create_language_pair_df(outcomes.sparkSession, main_langs)
        .join(counts, LANG_PAIR_COLUMNS, "left")
        .fillna(0)
    )


def trace_backlink_paths(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return every path with its backlink title and its ``state``: working, masked or dead."""
    audited = audited_links(pages, links, main_langs)
    backlinks = _as_backlinks(audited)
    backlink_keys = backlinks.select(*LANG_PAIR_COLUMNS, "target_key").distinct()
    live_titles = audited.join(
        prepare_for_skew_join(backlink_keys),
        [*LANG_PAIR_COLUMNS, "target_key"],
        "left_semi",
    )
    live_titles = (
        live_titles.select(*AUDITED_TITLE_KEY)
        .distinct()
        .withColumn("alive", F.lit(True))
    )
    targets = _as_targets(pages).withColumn(
        "source_lang", explode_other_languages(main_langs, "target_lang")
    )
    targets_with_backlinks = targets.join(
        backlinks.drop("target_key"), ["target_page_id", *LANG_PAIR_COLUMNS], "left"
    )
    state = (
        F.when(F.col("back_title").isNotNull(), "working")
        .when(F.col("alive"), "masked")
        .otherwise("dead")
    )
    return (
        audited.join(prepare_for_skew_join(live_titles), AUDITED_TITLE_KEY, "left")
        .join(targets_with_backlinks, ["target_key", *LANG_PAIR_COLUMNS])
        .select(
            *LANG_PAIR_COLUMNS,
            "page_id",
            "target_page_id",
            "source_title",
            "back_title",
            state.alias("state"),
        )
    )


def round_trip_mismatches(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return links that have backlinks but none to their source title, along with the backlink titles."""
    audited = audited_links(pages, links, main_langs)
    join_key = [*LANG_PAIR_COLUMNS, "target_key"]
    backlinks = _as_backlinks(audited).select(*join_key, "back_title").distinct()
    round_trip_keys = backlinks.select(
        *join_key, title_key("back_title").alias("source_title")
    )
    unmatched = audited.join(round_trip_keys, [*join_key, "source_title"], "left_anti")
    # Collect titles only for the targets that will be reported.
    backlink_titles = (
        backlinks.join(
            prepare_for_skew_join(unmatched.select(*join_key).distinct()),
            join_key,
            "left_semi",
        )
        .groupBy(*join_key)
        .agg(F.sort_array(F.collect_list("back_title")).alias("back_titles"))
    )
    return unmatched.join(prepare_for_skew_join(backlink_titles), join_key).select(
        *LANG_PAIR_COLUMNS, "page_id", "source_title", "back_titles"
    )


def audit_by_namespace(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Run the strict audit per namespace: a link must resolve in its namespace and round-trip to its source page."""
    unprefixed_key = F.when(in_content_namespace(), F.col("target_key")).otherwise(
        strip_title_prefix("target_key")
    )
    group_key = [*LANG_PAIR_COLUMNS, "namespace_id", "source_title", "target_key"]
    link_counts = (
        audited_links(pages, links, main_langs)
        .withColumn("target_key", unprefixed_key)
        .groupBy(*group_key)
        .count()
    )
    existing = pages.select(
        F.col("lang").alias("target_lang"),
        F.col("title").alias("target_key"),
        "namespace_id",
    )
    backlinks = swap_language_pair(link_counts).withColumns(
        {"source_title": F.col("target_key"), "target_key": F.col("source_title")}
    )
    return (
        link_counts.join(
            prepare_for_skew_join(existing.distinct()).withColumn("resolves", F.lit(1)),
            [*_TARGET_JOIN_KEY, "namespace_id"],
            "left",
        )
        .join(
            backlinks.select(*group_key, F.lit(1).alias("returns")), group_key, "left"
        )
        .groupBy(*LANG_PAIR_COLUMNS, "namespace_id")
        .agg(
            F.sum("count").alias("links"),
            F.sum(F.col("count") * F.col("resolves")).alias("resolved_links"),
            F.sum(F.col("count") * F.col("returns")).alias("returning_links"),
        )
        .fillna(0)
    )


def suggest_backlink_repairs(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Suggest missing backlinks for articles that are linked from exactly one article of the other wiki."""
    articles = pages.filter(is_article())
    unambiguous_links = (
        audited_links(articles, links, main_langs)
        .groupBy(*LANG_PAIR_COLUMNS, F.col("target_key").alias("title"))
        .agg(
            F.count("*").alias("claims"),
            display_title(F.min("source_title")).alias("target_title"),
        )
        .filter(F.col("claims") == 1)
    )
    repairs = swap_language_pair(unambiguous_links).join(
        select_as_source_pages(articles, "title"), ["source_lang", "title"]
    )
    existing = links.filter(is_language_pair_in(main_langs))
    return repairs.join(existing, LINK_KEY, "left_anti").select(
        *LINK_KEY, "target_title"
    )


def compare_dead_titles(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join two sets of dead titles, flagging each title with ``dead_before`` and ``dead_now``."""
    old = previous.select(*AUDITED_TITLE_KEY, F.lit(True).alias("dead_before"))
    new = current.select(*AUDITED_TITLE_KEY, F.lit(True).alias("dead_now"))
    return old.join(new, AUDITED_TITLE_KEY, "full").fillna(False)


def sample_for_review(
    dead_titles_df: DataFrame, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample dead titles uniformly per language pair, with sampling weights. Deterministic for given titles and seed."""
    sample_hash = F.xxhash64(F.lit(seed), *AUDITED_TITLE_KEY)
    sampled = top_k_per_group(
        dead_titles_df.select(*AUDITED_TITLE_KEY),
        LANG_PAIR_COLUMNS,
        [sample_hash, "source_title"],
        size,
        "sample_no",
    )
    totals = dead_titles_df.groupBy(*LANG_PAIR_COLUMNS).agg(
        F.count("*").alias("dead_titles")
    )
    weight = F.col("dead_titles") / F.least("dead_titles", F.lit(size))
    return sampled.join(totals, LANG_PAIR_COLUMNS).select(
        *LANG_PAIR_COLUMNS,
        "sample_no",
        "source_title",
        "dead_titles",
        weight.alias("weight"),
    )
