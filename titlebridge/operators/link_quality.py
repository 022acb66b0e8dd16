"""Detect invalid, conflicting and missing links, and suggest corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.keys import digest
from titlebridge.functions.titles import (
    strip_title_prefix,
    display_title,
    has_prefix,
    in_content_namespace,
    title_key,
)
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs
from titlebridge.operators.backlinks import audited_links
from titlebridge.operators.fuzzy_join import fuzzy_join
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.operators.ranking import best, most_common
from titlebridge.operators.translations import (
    SOURCE_PAGE_KEY,
    select_as_source_pages,
    is_translation,
    join_source_pages,
)
from titlebridge.scratch import materialize, materialize_with_count
from titlebridge.sources.schemas import LINK_KEY

# A title whose pages have more distinct translations than this is treated as a hub (a skewed join key).
MAX_VOTE_ROWS_PER_TITLE = 1000

_COUNTERPART_KEY = ["via_title", "via_lang"]


def _filter_to_stored_wikis(links: DataFrame, pages: DataFrame) -> DataFrame:
    wikis = materialize(pages.select(F.col("lang").alias("target_lang")).distinct())
    return links.join(wikis, "target_lang", "left_semi")


def link_faults(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each invalid link with its first matching ``fault``: orphan, self_link, empty_title or dangling.

    A link is dangling if its target wiki is stored but has no page matching the link's full title or,
    outside namespace 0, the title without its prefix.
    """
    links = links.select(*LINK_KEY, "target_title")
    basic_fault = (
        F.when(F.col("has_page").isNull(), "orphan")
        .when(F.col("source_lang") == F.col("target_lang"), "self_link")
        .when(F.col("target_title") == "", "empty_title")
    )
    checked_links = links.join(
        select_as_source_pages(pages, F.lit(True).alias("has_page")),
        SOURCE_PAGE_KEY,
        "left",
    )
    checked_links = checked_links.select(*links.columns, basic_fault.alias("fault"))

    def get_distinct_titles(target_pages: DataFrame) -> DataFrame:
        return target_pages.select(
            F.col("lang").alias("target_lang"), F.col("title").alias("name")
        ).distinct()

    join_key = ["target_lang", "name"]
    dangling_links = (
        _filter_to_stored_wikis(checked_links.filter(F.col("fault").isNull()), pages)
        .withColumn("name", title_key("target_title"))
        .join(prepare_for_skew_join(get_distinct_titles(pages)), join_key, "left_anti")
        .withColumn("name", strip_title_prefix("name"))
        .join(
            prepare_for_skew_join(
                get_distinct_titles(pages.filter(~in_content_namespace()))
            ),
            join_key,
            "left_anti",
        )
        .select(*links.columns, F.lit("dangling").alias("fault"))
    )
    return checked_links.filter(F.col("fault").isNotNull()).unionByName(dangling_links)


def infer_namespace_prefixes(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Infer each namespace's name per language as the most frequent prefix among its pages' outgoing links."""
    non_content_pages = pages.filter(~in_content_namespace())
    prefix = F.substring_index("target_title", ":", 1)
    prefixed_links = join_source_pages(
        links.filter(has_prefix("target_title")), non_content_pages, "namespace_id"
    )
    prefix_counts = prefixed_links.groupBy(
        "target_lang", "namespace_id", prefix.alias("prefix")
    ).count()
    return prefix_counts.groupBy("target_lang", "namespace_id").agg(
        most_common("prefix", "count").alias("prefix"),
        F.max("count").alias("prefix_links"),
        F.sum("count").alias("all_links"),
    )


def find_shared_link_targets(links: DataFrame) -> DataFrame:
    """Find target titles that are linked from multiple pages of the same wiki."""
    return (
        links.filter(F.col("target_title") != "")
        .groupBy(*LANG_PAIR_COLUMNS, title_key("target_title").alias("title_key"))
        .agg(
            F.count("*").alias("pages"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
        .filter(F.col("pages") > 1)
    )


def _content_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return links from namespace 0 pages to other languages, with their ``source_title`` and ``target_key``."""
    cross_lang_links = links.select(*LINK_KEY, "target_title").filter(
        F.col("source_lang") != F.col("target_lang")
    )
    joined = join_source_pages(
        cross_lang_links,
        pages.filter(in_content_namespace()),
        F.col("title").alias("source_title"),
    )
    return joined.withColumn("target_key", title_key("target_title"))


def find_translation_conflicts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Find mutually linked pages that link to different titles in the same third language.

    ``couple`` is an order-independent hash of the two linked titles. Pages are first joined with the other side's
    distinct translations, which avoids a many-to-many join between same-titled pages that all agree.
    """
    source = F.struct(
        F.col("source_lang").alias("lang"), F.col("source_title").alias("title")
    )
    target = F.struct(
        F.col("target_lang").alias("lang"), F.col("target_key").alias("title")
    )
    directed_links = _content_links(
        pages, _filter_to_stored_wikis(links, pages)
    ).select(
        *SOURCE_PAGE_KEY,
        F.col("target_lang").alias("partner_lang"),
        digest(F.least(source, target), F.greatest(source, target)).alias("couple"),
    )
    third_lang_links = directed_links.join(
        links.filter(is_translation()), SOURCE_PAGE_KEY
    ).filter(F.col("target_lang") != F.col("partner_lang"))

    def select_side(suffix: str, source_sorts_first: bool) -> DataFrame:
        return third_lang_links.filter(
            (F.col("source_lang") < F.col("partner_lang")) == source_sorts_first
        ).select(
            "couple",
            F.col("target_lang").alias("third_lang"),
            F.col("source_lang").alias(f"lang_{suffix}"),
            F.col("page_id").alias(f"page_id_{suffix}"),
            F.col("target_title").alias(f"title_{suffix}"),
            title_key("target_title").alias(f"key_{suffix}"),
        )

    join_key = ["couple", "third_lang"]
    side_a = select_side("a", True)
    side_b = select_side("b", False)
    conflicts = side_a.join(
        side_b.select(*join_key, "key_b").distinct(), join_key
    ).filter(F.col("key_a") != F.col("key_b"))
    return conflicts.join(side_b, [*join_key, "key_b"]).select(
        "lang_a", "page_id_a", "lang_b", "page_id_b", "third_lang", "title_a", "title_b"
    )


def _count_translation_votes(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Count the pages per source title and translation as ``votes``."""
    return (
        _content_links(pages, links.filter(is_translation()))
        .groupBy(
            F.col("source_title").alias("via_title"),
            F.col("source_lang").alias("via_lang"),
            "target_lang",
            display_title("target_title").alias("suggested_title"),
        )
        .agg(F.count("*").alias("votes"))
    )


def _select_top_voted(
    vote_totals: DataFrame, group_key: Sequence[str], sum_column: str
) -> DataFrame:
    """Return the title with the most ``votes`` per group and language, summing ``sum_column`` as ``all_votes``."""
    return vote_totals.groupBy(*group_key, "target_lang").agg(
        most_common("suggested_title", "votes").alias("suggested_title"),
        F.max("votes").alias("votes"),
        F.sum(sum_column).alias("all_votes"),
    )


def _select_top_voted_with_hubs(
    counterparts: DataFrame, vote_counts: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Select each page's top-voted titles without joining it to every vote row of the ``hubs`` it links to.

    Hub votes are aggregated once per distinct set of hubs. A page's top title is then either that set's top title or
    one that receives a vote from one of the page's non-hub ``counterparts``.
    """
    candidate_key = ["target_lang", "suggested_title"]
    hub_sets = (
        counterparts.join(hubs, _COUNTERPART_KEY, "left_semi")
        .groupBy(*SOURCE_PAGE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*_COUNTERPART_KEY))).alias("hubs"))
    )
    hub_vote_rows = (
        hub_sets.select("hubs")
        .distinct()
        .select("hubs", F.inline("hubs"))
        .join(vote_counts, _COUNTERPART_KEY)
    )
    hub_votes = hub_vote_rows.groupBy("hubs", *candidate_key).agg(
        F.sum("votes").alias("votes")
    )

    top_hub_titles = hub_sets.join(
        _select_top_voted(hub_votes, ["hubs"], "votes"), "hubs"
    ).withColumn("votes", F.lit(0))
    non_hub_votes = counterparts.join(hubs, _COUNTERPART_KEY, "left_anti").join(
        vote_counts, _COUNTERPART_KEY
    )
    vote_totals = (
        top_hub_titles.unionByName(
            non_hub_votes.withColumn("all_votes", F.col("votes")),
            allowMissingColumns=True,
        )
        .groupBy(*SOURCE_PAGE_KEY, *candidate_key)
        .agg(F.sum("votes").alias("other_votes"), F.sum("all_votes").alias("all_votes"))
        .join(hub_sets, SOURCE_PAGE_KEY, "left")
        .join(prepare_for_skew_join(hub_votes), ["hubs", *candidate_key], "left")
        .withColumn("votes", F.col("other_votes") + F.coalesce("votes", F.lit(0)))
    )
    return _select_top_voted(vote_totals, SOURCE_PAGE_KEY, "all_votes")


def suggest_missing_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Suggest links that a page lacks but its linked pages have, using the most common title among those pages."""
    vote_counts = materialize(_count_translation_votes(pages, links))
    rows_per_title = vote_counts.groupBy(*_COUNTERPART_KEY).count()
    hubs, hub_count = materialize_with_count(
        rows_per_title.filter(F.col("count") > MAX_VOTE_ROWS_PER_TITLE)
    )
    counterparts = _content_links(pages, _filter_to_stored_wikis(links, pages)).select(
        *SOURCE_PAGE_KEY,
        F.col("target_key").alias("via_title"),
        F.col("target_lang").alias("via_lang"),
    )
    if hub_count:
        suggestions = _select_top_voted_with_hubs(counterparts, vote_counts, hubs)
    else:
        grouped_votes = counterparts.join(vote_counts, _COUNTERPART_KEY).groupBy(
            *LINK_KEY, "suggested_title"
        )
        suggestions = _select_top_voted(
            grouped_votes.agg(F.sum("votes").alias("votes")), SOURCE_PAGE_KEY, "votes"
        )
    return suggestions.filter(F.col("target_lang") != F.col("source_lang")).join(
        links, LINK_KEY, "left_anti"
    )


def dangling_link_repairs(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return the closest namespace 0 title within edit distance 2 for each dangling link between main wikis."""
    content_pages = pages.filter(
        in_content_namespace() & F.col("lang").isin(*main_langs)
    )
    join_key = ["target_lang", "text"]
    existing_titles = pages.select(
        F.col("lang").alias("target_lang"), F.col("title").alias("text")
    ).distinct()
    link_targets = audited_links(content_pages, links, main_langs).select(
        *LINK_KEY, F.col("target_key").alias("text")
    )
    dangling_links = materialize(
        link_targets.filter(F.col("text") != "").join(
            prepare_for_skew_join(existing_titles), join_key, "left_anti"
        )
    )
    candidate_titles = content_pages.select(
        F.col("lang").alias("target_lang"), F.col("title").alias("word")
    ).distinct()
    best_matches = best(
        fuzzy_join(
            dangling_links.select(*join_key).distinct(),
            candidate_titles,
            ["target_lang"],
        ),
        join_key,
        ["distance", "word"],
    )
    return dangling_links.join(prepare_for_skew_join(best_matches), join_key).select(
        *LINK_KEY,
        F.col("word").alias("repaired_title"),
        F.col("distance").alias("edit_distance"),
    )
