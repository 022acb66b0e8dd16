"""Translation coverage and page overlap between languages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.titles import display_title, is_article
from titlebridge.languages import (
    MAIN_LANGS,
    LANG_PAIR_COLUMNS,
    Langs,
    is_language_pair_in,
    explode_other_languages,
)
from titlebridge.operators.ranking import top_k_per_group
from titlebridge.operators.translations import (
    SOURCE_PAGE_KEY,
    select_as_source_pages,
    is_translation,
)
from titlebridge.scratch import materialize
from titlebridge.sources.schemas import LINK_KEY


def compute_translation_coverage(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the fraction of non-redirect pages translated into each language, per wiki and namespace."""
    non_redirects = select_as_source_pages(
        pages.filter(~F.col("is_redirect")), "namespace_id"
    )
    group_key = ["source_lang", "namespace_id"]
    translated = (
        links.filter(is_translation())
        .join(non_redirects, SOURCE_PAGE_KEY)
        .groupBy(*group_key, "target_lang")
    )
    return (
        translated.agg(F.count("*").alias("translated_pages"))
        .join(
            non_redirects.groupBy(*group_key).agg(F.count("*").alias("pages")),
            group_key,
        )
        .withColumn("coverage", F.col("translated_pages") / F.col("pages"))
        .withColumnRenamed("source_lang", "lang")
    )


def find_untranslated_articles(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS
) -> DataFrame:
    """Return each main-wiki article, with its ``title``, once for every other main language it does not link to."""
    articles = select_as_source_pages(
        pages.filter(is_article() & F.col("lang").isin(*main_langs)), "title"
    )
    display_articles = articles.withColumn("title", display_title("title"))
    expected_links = display_articles.withColumn(
        "target_lang", explode_other_languages(main_langs, "source_lang")
    )
    return expected_links.join(
        links.filter(is_language_pair_in(main_langs)), LINK_KEY, "left_anti"
    )


def rank_missing_translations(
    pages: DataFrame, links: DataFrame, main_langs: Langs = MAIN_LANGS, k: int = 100
) -> DataFrame:
    """Return the top ``k`` untranslated articles per main language pair, ranked by their number of other translations."""
    translation_counts = (
        links.filter(is_translation())
        .groupBy(*SOURCE_PAGE_KEY)
        .agg(F.count("*").alias("link_langs"))
    )
    candidates = find_untranslated_articles(pages, links, main_langs).join(
        translation_counts, SOURCE_PAGE_KEY
    )
    ranked = top_k_per_group(
        candidates, LANG_PAIR_COLUMNS, [F.desc("link_langs"), "page_id"], k, "want_rank"
    )
    return ranked.select(
        *LANG_PAIR_COLUMNS, "want_rank", "page_id", "title", "link_langs"
    )


def _count_shared_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``X.T @ X`` for each batch's sparse page-by-language matrix ``X``, one language at a time."""
    for batch in batches:
        page_langs = batch.column("langs")
        encoded_langs = page_langs.flatten().dictionary_encode()
        lengths = page_langs.value_lengths().to_numpy()
        lang_ids_by_page = pa.ListArray.from_arrays(
            np.cumsum([0, *lengths]), encoded_langs.indices
        )
        lang_ids = encoded_langs.indices.to_numpy()
        page_indices_by_lang = np.repeat(np.arange(len(lang_ids_by_page)), lengths)[
            np.argsort(lang_ids, kind="stable")
        ]
        matrix_entries = []
        for lang_a, page_indices in enumerate(
            np.split(page_indices_by_lang, np.cumsum(np.bincount(lang_ids))[:-1])
        ):
            lang_b, counts = (
                column.to_numpy()
                for column in lang_ids_by_page.take(page_indices)
                .flatten()
                .value_counts()
                .flatten()
            )
            matrix_entries.append((np.full(len(lang_b), lang_a), lang_b, counts))
        lang_a, lang_b, counts = map(np.concatenate, zip(*matrix_entries))
        yield pa.record_batch(
            [*map(encoded_langs.dictionary.take, (lang_a, lang_b)), counts],
            ["lang_a", "lang_b", "shared_pages"],
        )


def compute_language_cooccurrence(links: DataFrame) -> DataFrame:
    """Count the pages that link to both ``lang_a`` and ``lang_b`` for every pair, including self-pairs.

    A page has at most one link per language, so the collected arrays stay small. Language pairs are never
    exploded per page: a task emits one sparse matrix for each batch of pages.
    """
    page_langs = (
        links.groupBy(*SOURCE_PAGE_KEY)
        .agg(F.collect_set("target_lang").alias("langs"))
        .select("langs")
    )
    partial_counts = page_langs.mapInArrow(
        _count_shared_pages, "lang_a STRING, lang_b STRING, shared_pages BIGINT"
    )
    return partial_counts.groupBy("lang_a", "lang_b").agg(
        F.sum("shared_pages").alias("shared_pages")
    )


def compute_language_overlap(links: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the page sets covered by each pair of target languages."""
    cooccurrence = materialize(compute_language_cooccurrence(links))
    diagonal = cooccurrence.filter(F.col("lang_a") == F.col("lang_b"))
    pairs = cooccurrence.filter(F.col("lang_a") < F.col("lang_b"))
    for side in "ab":
        page_counts = diagonal.select(
            f"lang_{side}", F.col("shared_pages").alias(f"pages_{side}")
        )
        pairs = pairs.join(page_counts, f"lang_{side}")
    jaccard = F.col("shared_pages") / (
        F.col("pages_a") + F.col("pages_b") - F.col("shared_pages")
    )
    return pairs.select(
        "lang_a",
        "lang_b",
        "pages_a",
        "pages_b",
        "shared_pages",
        jaccard.alias("jaccard"),
    )
