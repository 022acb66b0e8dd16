"""Join links to their source pages to build the translation table and bilingual dictionaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.titles import display_title, strip_namespace
from titlebridge.languages import MAIN_LANGS, LANG_PAIR_COLUMNS, Langs

SOURCE_PAGE_KEY = ["source_lang", "page_id"]


def select_as_source_pages(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the page key and ``columns``, aliasing ``lang`` to ``source_lang`` for joins with links."""
    return pages.select(F.col("lang").alias("source_lang"), "page_id", *columns)


def join_source_pages(
    links: DataFrame, pages: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join links to their source pages, adding the given page columns."""
    return links.join(select_as_source_pages(pages, *columns), SOURCE_PAGE_KEY)


def is_translation() -> Column:
    """Return a predicate matching links with a non-empty target title in another language."""
    return (F.col("target_title") != "") & (
        F.col("target_lang") != F.col("source_lang")
    )


def translation_documents(
    pages: DataFrame,
    links: DataFrame,
    main_langs: Langs = MAIN_LANGS,
    page_columns: Sequence[str] = (),
) -> DataFrame:
    """Return both titles and ``page_columns`` for each cross-language link from an existing main-language page."""
    outgoing = links.filter(
        F.col("source_lang").isin(*main_langs)
        & (F.col("source_lang") != F.col("target_lang"))
    )
    joined = join_source_pages(
        outgoing, pages, display_title("title").alias("original_title"), *page_columns
    )
    return joined.select(
        *LANG_PAIR_COLUMNS,
        "page_id",
        "original_title",
        F.col("target_title").alias("translated"),
        *page_columns
    )


def build_bilingual_dictionary(documents: DataFrame) -> DataFrame:
    """Return the distinct title pairs and their page counts per language pair, with namespace prefixes stripped."""
    target_title = strip_namespace(F.col("translated"), F.col("original_title")).alias(
        "target_title"
    )
    entries = documents.select(
        *LANG_PAIR_COLUMNS, F.col("original_title").alias("source_title"), target_title
    )
    return (
        entries.filter(F.col("target_title") != "")
        .groupBy(*entries.columns)
        .agg(F.count("*").alias("pages"))
    )
