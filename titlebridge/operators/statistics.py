"""Statistics on the pages, links and title terms of the main wikis.

The DataFrames broadcast in this module have only one row per main language.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.languages import (
    MAIN_LANGS,
    LANG_PAIR_COLUMNS,
    Langs,
    create_language_df,
)
from titlebridge.operators.ranking import most_common, top_k_per_group


def find_duplicate_titles(
    pages: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return each wiki's duplicate titles with their namespaces, flagging the most duplicated as ``is_modal``."""
    duplicates = (
        pages.filter(F.col("lang").isin(*main_langs))
        .groupBy("lang", "title")
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_set("namespace_id")).alias("namespace_ids"),
        )
        .filter(F.col("copies") > 1)
    )
    max_copies = F.broadcast(
        duplicates.groupBy("lang").agg(F.max("copies").alias("most"))
    )
    return duplicates.join(max_copies, "lang").select(
        *duplicates.columns, (F.col("copies") == F.col("most")).alias("is_modal")
    )


def compute_page_statistics(
    pages: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Compute the page count, duplicate count and most duplicated titles (including ties) for each main wiki."""
    title_counts = (
        pages.filter(F.col("lang").isin(*main_langs))
        .groupBy("lang", "title")
        .agg(F.count("*").alias("copies"))
    )
    totals = title_counts.groupBy("lang").agg(
        F.sum("copies").alias("pages_total"),
        F.sum(F.col("copies") - 1).alias("duplicate_pages"),
        F.max("copies").alias("copies"),
    )
    return (
        title_counts.join(F.broadcast(totals), ["lang", "copies"])
        .groupBy("lang", "pages_total", "duplicate_pages")
        .agg(
            F.sort_array(F.collect_list("title")).alias("most_duplicated_page"),
            F.max("copies").alias("most_page_duplicates"),
        )
    )


def count_links_by_pair(links: DataFrame) -> DataFrame:
    """Count links per language pair. Pairs without links are omitted."""
    return links.groupBy(*LANG_PAIR_COLUMNS).agg(F.count("*").alias("links"))


def compute_link_statistics(
    links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Summarize each main wiki's link counts to other languages, with a count column for each main language."""
    source = F.col("source_lang")
    target = F.col("target_lang")
    link_count = F.col("links")
    pair_counts = count_links_by_pair(
        links.filter(source.isin(*main_langs) & (source != target))
    )
    return pair_counts.groupBy(source.alias("lang")).agg(
        F.count("*").alias("translation_languages_count"),
        F.avg(link_count).alias("average_translations"),
        F.max(link_count).alias("most_translations"),
        most_common("target_lang", "links").alias("most_translated_language"),
        *(
            F.max(F.when(target == lang, link_count)).alias(f"to_lang_{lang}")
            for lang in main_langs
        ),
    )


def build_stats_report(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Build one row of page and link statistics per main language, including languages with no data."""
    report = (
        create_language_df(pages.sparkSession, main_langs)
        .join(compute_page_statistics(pages, main_langs), "lang", "left")
        .join(compute_link_statistics(links, main_langs), "lang", "left")
    )
    count_columns = [
        "pages_total",
        "duplicate_pages",
        "most_page_duplicates",
        "translation_languages_count",
    ]
    return report.fillna(0, count_columns).withColumn(
        "most_duplicated_page", F.coalesce("most_duplicated_page", F.array())
    )


def build_language_pair_matrix(
    links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Count links from each main language to every other target language in ``links``; null for pairs with no links."""
    source = F.col("source_lang")
    cells = [
        F.struct(
            F.lit(lang).alias("source_lang"),
            F.sum(F.when(source == lang, 1)).alias("links"),
        )
        for lang in main_langs
    ]
    matrix = (
        links.groupBy("target_lang")
        .agg(F.array(*cells).alias("cells"))
        .select("target_lang", F.inline("cells"))
    )
    return matrix.filter(source != F.col("target_lang")).select(
        *LANG_PAIR_COLUMNS, "links"
    )


def get_top_terms(vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent terms in each wiki's titles."""
    ranked = top_k_per_group(
        vocabulary, ["lang"], [F.desc("cf"), F.desc("term")], k, "term_rank"
    )
    return ranked.select("lang", "term_rank", "term", "cf")


def find_repeated_terms(vocabulary: DataFrame) -> DataFrame:
    """Return the terms that occur more than once within a single title."""
    return vocabulary.filter(F.col("cf") > F.col("df")).select(
        "lang", "term", "cf", "df"
    )
