"""Compare fuzzy and range joins with brute force, and check the plans of size-aware and skewed joins."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_max_task_fraction, rows
from titlebridge.operators.fuzzy_join import fuzzy_join
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.range_join import range_join


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def random_string(rng: Random, max_length: int) -> str:
    return "".join(rng.choices("abé𐐀\uffee", k=rng.randrange(max_length + 1)))


def add_typos(rng: Random, word: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(word) + 1)
        word = (
            word[:position]
            + random_string(rng, 1)
            + word[position + rng.randrange(2) :]
        )
    return word


@pytest.mark.parametrize(
    "max_broadcast_texts, max_words_per_key",
    [(1000, 1000), (0, 1000), (0, 3)],
    ids=["broadcast", "shuffled", "split"],
)
def test_fuzzy_join_finds_all_pairs_within_edit_distance(
    spark, monkeypatch, max_broadcast_texts, max_words_per_key
):
    monkeypatch.setattr(
        "titlebridge.operators.fuzzy_join.MAX_BROADCAST_TEXTS", max_broadcast_texts
    )
    rng = Random(0)
    words = {random_string(rng, 14) for _ in range(150)} | {
        f"List_of_minor_planets_{n}" for n in range(80, 140)
    }
    texts = {add_typos(rng, word) for word in sorted(words) * 2}
    actual = fuzzy_join(
        create_df(
            spark,
            "lang STRING, text STRING",
            [("cs", text) for text in texts] + [("fi", "a")],
        ),
        create_df(spark, "lang STRING, word STRING", [("cs", word) for word in words]),
        ["lang"],
        max_words_per_key,
    )
    pairs = [
        (text, word)
        for text in texts
        for word in words
        if abs(len(text) - len(word)) <= 2
    ]
    expected = [
        ("cs", *pair, distance)
        for pair in pairs
        if (distance := edit_distance(*pair)) <= 2
    ]
    assert rows(actual.distinct(), "lang", "text", "word", "distance") == sorted(
        expected
    )


def test_range_join_returns_each_match_once(spark):
    rng = Random(0)
    values = {random_string(rng, 5) for _ in range(400)}
    ranges = {(random_string(rng, 4), random_string(rng, 4)) for _ in range(300)}
    ranges |= {(value, value) for value in sorted(values)[:20]}
    actual = range_join(
        create_df(
            spark,
            "lang STRING, low STRING, high STRING",
            [("cs", *bounds) for bounds in ranges] + [("cs", None, "b")],
        ),
        create_df(
            spark,
            "lang STRING, term STRING",
            [("cs", value) for value in values] + [("fi", "a")],
        ),
        ["lang"],
        "term",
    )
    expected = [
        (low, high, value)
        for low, high in ranges
        for value in values
        if low <= value <= high
    ]
    assert rows(actual, "low", "high", "term") == sorted(expected)


@pytest.mark.parametrize("max_bytes, broadcast", [(10_000, True), (100, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    crowded_spark, monkeypatch, capsys, max_bytes, broadcast
):
    monkeypatch.setattr("titlebridge.operators.joins.MAX_BROADCAST_BYTES", max_bytes)
    measured = materialize_with_stats(crowded_spark.range(90, 190))
    table = crowded_spark.range(100)
    for joined in measured.join(table, ["id"]), measured.rows.join(
        measured.narrow(table, ["id"]), "id"
    ):
        assert rows(joined) == [(i,) for i in range(90, 100)]
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_hot_key_is_split_across_tasks_only_if_aggregate_is_prepared_for_skew_join(
    crowded_spark,
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    table = crowded_spark.range(60_000, numPartitions=16).select(
        key, F.md5(F.col("id").cast("string")).alias("text")
    )
    totals = table.groupBy("key").count()
    assert get_max_task_fraction(table.join(totals, "key")) > 0.33
    assert (
        get_max_task_fraction(table.join(prepare_for_skew_join(totals), "key")) < 0.15
    )


def test_prefilter_drops_most_rows_before_shuffle_when_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("titlebridge.operators.joins.MAX_BROADCAST_BYTES", 20_000)
    measured = materialize_with_stats(
        spark.range(0, 50_000, 50).withColumn("text", F.lit("x" * 50))
    )
    table = spark.range(50_000)
    filtered_rows = set(rows(measured.narrow(table, ["id"])))
    assert (
        not measured.fits_broadcast()
        and set(rows(measured.rows, "id")) <= filtered_rows
        and len(filtered_rows) < 3000
    )
    assert measured.join(table.select(F.col("id").cast("int")), ["id"]).count() == 1000
