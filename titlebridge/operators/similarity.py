"""Near-duplicate title detection for unlinked articles, using MinHash LSH banding (Broder, 1997).

A word shared by many titles skews a few band buckets. Those are split by prefix filtering (Xiao et al., 2008),
which drops no pairs: two similar titles always share one of their rarest trigrams.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.text import TITLE_ANALYZER, character_ngrams
from titlebridge.languages import MAIN_LANGS, Langs
from titlebridge.operators.coverage import find_untranslated_articles
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.scratch import materialize, materialize_with_count
from titlebridge.session import repartition_for_parallelism

MIN_SIMILARITY = 0.5
MAX_TITLES_PER_BAND = 200

# Two titles collide in at least one band with probability 1 - (1 - s**4)**72: 99% at similarity 0.5, 0.7% at 0.1.
_BANDS = 72
_HASHES_PER_BAND = 4

_DUPLICATE_TITLE_SHARDS = 256

_LANG_PAIR_COLUMNS = ["lang_a", "lang_b"]


def _add_band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add one hash per band, computed from each row's hashed ``grams``, which must be non-empty."""
    multipliers = (
        2
        * np.random.default_rng(0).integers(
            2**63, size=(_BANDS, _HASHES_PER_BAND), dtype=np.uint64
        )
        + 1
    )
    for batch in batches:
        ngrams = batch.column("grams")
        hashes = ngrams.flatten().to_numpy().view(np.uint64)
        row_starts = ngrams.offsets.to_numpy()[:-1] - ngrams.offsets[0].as_py()
        bands = np.zeros((len(batch), _BANDS), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bands[:, band] += np.minimum.reduceat(hashes * multiplier, row_starts)
        offsets = np.arange(0, bands.size + 1, _BANDS, dtype=np.int32)
        yield batch.append_column(
            "bands", pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())
        )


def _build_prefix_filter_keys(texts: DataFrame) -> DataFrame:
    """Build blocking keys such that any two similar texts on opposite sides of the join share at least one.

    With n-grams sorted rarest first, a shared n-gram must appear within a short prefix of the smaller text and a
    longer prefix of the larger one. Either side may be the smaller, so keys are generated for both cases.
    """
    ngrams = texts.select("text", "first", F.explode("grams").alias("gram")).distinct()
    by_text = ngrams.join(
        prepare_for_skew_join(ngrams.groupBy("gram").count()), "gram"
    ).groupBy("text", "first")
    sorted_ngrams = by_text.agg(
        F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias("grams")
    )
    is_smaller = F.col("first") == F.col("first_is_smaller")
    min_overlap = F.when(
        is_smaller, 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY)
    ).otherwise(MIN_SIMILARITY) * F.size("grams")
    prefix = F.slice(
        "grams", 1, (F.size("grams") - F.ceil(min_overlap) + 1).cast("int")
    )
    return (
        sorted_ngrams.withColumn("first_is_smaller", F.explode(F.lit([True, False])))
        .withColumn("gram", F.explode(prefix))
        .select(
            "text", "first", F.xxhash64("gram", "first_is_smaller").alias("prefix_key")
        )
    )


def _split_skewed_bands(banded: DataFrame, max_titles_per_band: int) -> DataFrame:
    band_sizes = banded.groupBy("band").count()
    skewed_bands, skewed_band_count = materialize_with_count(
        band_sizes.filter(F.col("count") > max_titles_per_band).select("band")
    )
    if not skewed_band_count:
        return banded
    skewed_rows = materialize(banded.join(skewed_bands, "band", "left_semi"))
    rekeyed = skewed_rows.join(
        _build_prefix_filter_keys(skewed_rows), ["text", "first"]
    ).withColumn("band", F.xxhash64("band", "prefix_key"))
    return banded.join(skewed_bands, "band", "left_anti").unionByName(
        rekeyed.drop("prefix_key")
    )


def _select_side(
    df: DataFrame, side: str, shared_cols: list[str], side_cols: list[str]
) -> DataFrame:
    """Select the rows of side ``a`` or ``b``, suffixing each of ``side_cols`` with the side name."""
    suffixed_cols = (F.col(name).alias(f"{name}_{side}") for name in side_cols)
    return df.filter(F.col("first") == (side == "a")).select(
        *shared_cols, *suffixed_cols
    )


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    intersection_size = F.size(F.array_intersect(left_col, right_col))
    return intersection_size / (
        F.size(left_col) + F.size(right_col) - intersection_size
    )


def _find_similar_text_pairs(texts: DataFrame, max_titles_per_band: int) -> DataFrame:
    """Find pairs of texts from opposite sides of a language pair with a similarity of at least ``MIN_SIMILARITY``."""
    trigram_hashes = F.transform(
        F.array_distinct(character_ngrams(F.col("text"), 3)),
        lambda gram: F.xxhash64(gram),
    )
    hashed = (
        repartition_for_parallelism(texts, "text")
        .withColumn("grams", trigram_hashes)
        .withColumn("size", F.size("grams"))
    )
    signatures = materialize(
        hashed.mapInArrow(
            _add_band_hashes, f"{hashed.schema.toDDL()}, bands ARRAY<BIGINT>"
        )
    )
    banded = signatures.withColumn("band", F.explode("bands")).withColumn(
        "band", F.xxhash64("band", *_LANG_PAIR_COLUMNS)
    )
    banded = _split_skewed_bands(banded.drop("bands"), max_titles_per_band)

    side_a, side_b = (
        _select_side(banded, side, ["band", *_LANG_PAIR_COLUMNS], ["text", "size"])
        for side in "ab"
    )
    candidates = (
        side_a.join(side_b.hint("merge"), ["band", *_LANG_PAIR_COLUMNS])
        .filter(
            F.least("size_a", "size_b")
            >= MIN_SIMILARITY * F.greatest("size_a", "size_b")
        )
        .select(*_LANG_PAIR_COLUMNS, "text_a", "text_b")
        .distinct()
    )
    for side in "ab":
        candidates = candidates.join(
            _select_side(signatures, side, _LANG_PAIR_COLUMNS, ["text", "grams"]),
            [f"text_{side}", *_LANG_PAIR_COLUMNS],
        )
    return candidates.withColumn(
        "similarity", _jaccard_similarity("grams_a", "grams_b")
    ).filter(F.col("similarity") >= MIN_SIMILARITY)


def _expand_to_article_pairs(text_pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """Expand text pairs into article pairs.

    When many articles share each text, a small input produces a large join output, which adaptive query execution
    cannot predict. Side ``b`` is therefore sharded, and side ``a`` is replicated to the shards in use.
    """
    pages_a, pages_b = (
        _select_side(articles, side, _LANG_PAIR_COLUMNS, ["text", "page_id"])
        for side in "ab"
    )
    pages_b = pages_b.withColumn(
        "shard", F.pmod(F.hash("page_id_b"), F.lit(_DUPLICATE_TITLE_SHARDS))
    )
    replicated_a = (
        text_pairs.select(*_LANG_PAIR_COLUMNS, "text_a", "text_b", "similarity")
        .join(pages_b.drop("page_id_b").distinct(), ["text_b", *_LANG_PAIR_COLUMNS])
        .join(pages_a, ["text_a", *_LANG_PAIR_COLUMNS])
    )
    article_pairs = repartition_for_parallelism(replicated_a, "page_id_a").join(
        pages_b, ["text_b", "shard", *_LANG_PAIR_COLUMNS]
    )
    return article_pairs.select(
        "lang_a", "page_id_a", "lang_b", "page_id_b", "similarity"
    )


def find_similar_unlinked_titles(
    pages: DataFrame,
    links: DataFrame,
    main_langs: Langs = MAIN_LANGS,
    max_titles_per_band: int = MAX_TITLES_PER_BAND,
) -> DataFrame:
    """Find article pairs across two main wikis with similar titles, where neither links to the other's language.

    Each pair includes its exact trigram Jaccard ``similarity``, which is at least ``MIN_SIMILARITY``. About 1% of
    pairs at that threshold are missed. Identical titles are deduplicated before comparison.
    """
    source_lang = F.col("source_lang")
    target_lang = F.col("target_lang")
    unlinked = materialize(
        find_untranslated_articles(pages, links, main_langs).select(
            F.least(source_lang, target_lang).alias("lang_a"),
            F.greatest(source_lang, target_lang).alias("lang_b"),
            (source_lang < target_lang).alias("first"),
            F.array_join(TITLE_ANALYZER.terms("title"), " ").alias("text"),
            "page_id",
        )
    )
    text_pairs = _find_similar_text_pairs(
        unlinked.filter(F.length("text") >= 3).drop("page_id").distinct(),
        max_titles_per_band,
    )
    return _expand_to_article_pairs(text_pairs, unlinked)
