"""Exact similarity join for strings within an edit distance of two.

Each word is split into five segments. Two edits affect at most two of them, so a matching text still contains the other
three, shifted by at most two positions. Each choice of segments to omit yields a blocking key for an equi-join, and
only strings that share a key are compared. The approach follows Pass-Join (Li, Deng, Wang and Feng, 2011).

Templated titles, such as thousands of ``List_of_..._1234``, produce a few hot keys. Two strings with the same key
match if and only if their omitted parts do, so hot keys are refined by recursively segmenting those parts.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.functions.literals import literal_structs
from titlebridge.operators.joins import materialize_with_stats
from titlebridge.scratch import materialize, materialize_with_count
from titlebridge.session import repartition_for_parallelism

MAX_EDITS = 2
MAX_WORDS_PER_KEY = 1000

# This few texts cannot cause key skew. They are broadcast, which avoids shuffling the words.
MAX_BROADCAST_TEXTS = 100

_NUM_SEGMENTS = 5
_SPLIT_FIELDS = ("from_a", "to_a", "growth_a", "from_b", "to_b", "growth_b")


def _enumerate_splits(edited: bool) -> list[dict]:
    """List every way to omit two segments as gaps a and b, with the length changes that edits can cause in each gap."""
    one_edit_deltas, two_edit_deltas = (
        (range(-1, 2), range(-2, 3)) if edited else ([0], [0])
    )
    splits = []
    for a, b in combinations(range(_NUM_SEGMENTS), 2):
        if b == a + 1:
            splits += [
                (a, b + 1, delta, _NUM_SEGMENTS, _NUM_SEGMENTS, 0)
                for delta in two_edit_deltas
            ]
        else:
            splits += [
                (a, a + 1, delta_a, b, b + 1, delta_b)
                for delta_a, delta_b in product(one_edit_deltas, repeat=2)
            ]
    return [dict(zip(_SPLIT_FIELDS, split)) for split in splits]


def _refine_blocking_keys(df: DataFrame, edited: bool) -> DataFrame:
    """Segment each row's ``rest``, hashing the retained segments into ``key`` and using the gaps as the new ``rest``."""
    delta_a = F.col("growth_a")
    total_delta = F.col("growth_a") + F.col("growth_b")
    word_length = F.length("rest") - total_delta

    def segment_offset(segment_col: str) -> Column:
        return (F.col(segment_col) * word_length / _NUM_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        segment_offset("from_a"),
        segment_offset("to_a") + delta_a,
        segment_offset("from_b") + delta_a,
        segment_offset("to_b") + total_delta,
        F.length("rest"),
    ]
    head, gap_a, middle, gap_b, tail = (
        F.substr("rest", start + 1, end - start)
        for start, end in zip(offsets, offsets[1:])
    )
    key = F.xxhash64("key", word_length, "from_a", "from_b", head, middle, tail)
    splits = literal_structs(
        _enumerate_splits(edited), ", ".join(f"{name} INT" for name in _SPLIT_FIELDS)
    )
    return (
        df.select("*", F.inline(splits))
        .filter(
            (word_length >= 0) & (offsets[2] >= offsets[1]) & (offsets[4] >= offsets[3])
        )
        .withColumns({"key": key, "rest": F.concat(gap_a, gap_b)})
        .drop(*_SPLIT_FIELDS)
    )


def _generate_candidate_pairs(
    texts: DataFrame,
    words: DataFrame,
    scope_cols: Sequence[str],
    max_words_per_key: int,
) -> DataFrame:
    """Join texts and words on blocking keys, refining hot keys until no splittable key exceeds ``max_words_per_key``."""
    candidate_dfs = []
    while True:
        texts = _refine_blocking_keys(texts, edited=True)
        words = _refine_blocking_keys(words, edited=False)
        # A two-character ``rest`` cannot be refined further, but the alphabet size then bounds the words per key.
        key_counts = words.filter(F.length("rest") > MAX_EDITS).groupBy("key").count()
        hot_keys, hot_key_count = materialize_with_count(
            key_counts.filter(F.col("count") > max_words_per_key).select("key")
        )
        non_skewed_words = (
            words.join(hot_keys, "key", "left_anti") if hot_key_count else words
        )
        # Force a sort-merge join: size estimates ignore that both sides were exploded, so a broadcast is unsafe.
        candidate_dfs.append(
            texts.drop("rest").join(
                non_skewed_words.drop("rest").hint("merge"), ["key", *scope_cols]
            )
        )
        if not hot_key_count:
            return reduce(DataFrame.unionByName, candidate_dfs)
        texts = materialize(texts.join(hot_keys, "key", "left_semi").distinct())
        words = materialize(words.join(hot_keys, "key", "left_semi").distinct())


def fuzzy_join(
    texts: DataFrame,
    words: DataFrame,
    scope_cols: Sequence[str],
    max_words_per_key: int = MAX_WORDS_PER_KEY,
) -> DataFrame:
    """Join each distinct ``text`` to every distinct ``word`` within two edits that has the same ``scope_cols``.

    Adds the edit ``distance`` and keeps all other columns. The result may contain duplicate pairs.
    """

    def with_initial_key(df: DataFrame, column: str) -> DataFrame:
        return df.withColumns({"key": F.xxhash64(*scope_cols), "rest": F.col(column)})

    query_texts = materialize_with_stats(texts)
    if query_texts.count <= MAX_BROADCAST_TEXTS and query_texts.fits_broadcast(
        copies=len(_enumerate_splits(edited=True))
    ):
        text_keys = F.broadcast(
            _refine_blocking_keys(
                with_initial_key(query_texts.rows, "text"), edited=True
            ).drop("rest")
        )
        pairs = text_keys.join(
            _refine_blocking_keys(with_initial_key(words, "word"), edited=False).drop(
                "rest"
            ),
            ["key", *scope_cols],
        )
    else:
        texts = with_initial_key(
            repartition_for_parallelism(query_texts.rows, "text"), "text"
        )
        words = with_initial_key(repartition_for_parallelism(words, "word"), "word")
        pairs = _generate_candidate_pairs(texts, words, scope_cols, max_words_per_key)
    distance = F.levenshtein("text", "word", MAX_EDITS)
    return (
        pairs.drop("key")
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )
