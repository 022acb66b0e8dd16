"""Test bilingual lexicon extraction on synthetic translations."""

from collections import Counter
from random import Random

import pytest

from tests.support import create_df, rows
from titlebridge.operators import joins, lexicon

DOCUMENTS_SCHEMA = (
    "source_lang STRING, target_lang STRING, page_id BIGINT, "
    "original_title_terms ARRAY<STRING>, translated_terms ARRAY<STRING>"
)


def documents(spark, title_pairs):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [("cs", "sk", page_id, *pair) for page_id, pair in enumerate(title_pairs)],
    )


def test_word_alignment_matches_reference_for_common_and_rare_source_terms(
    spark, monkeypatch
):
    monkeypatch.setattr(lexicon, "MAX_WINDOW_CELLS", 50)
    title_pairs = [
        (
            ["list", *Random(seed).sample("abcdefgh", 2)],
            Random(seed**2).sample("uvwxy", 2),
        )
        for seed in range(40)
    ]
    model = {
        (source, target): 1
        for sources, targets in title_pairs
        for source in sources
        for target in targets
    }
    for _ in range(2):
        expected_counts, totals = Counter(), Counter()
        for sources, targets in title_pairs:
            for source, target in (
                (source, target) for source in sources for target in targets
            ):
                posterior = model[source, target] / sum(
                    model[candidate, target] for candidate in sources
                )
                expected_counts[source, target] += posterior
                totals[source] += posterior
        model = {
            pair: count / totals[pair[0]] for pair, count in expected_counts.items()
        }
    actual = rows(
        lexicon.word_alignment(documents(spark, title_pairs), 2),
        "source_term",
        "target_term",
        "probability",
    )
    assert len(actual) == len(model) and {
        row[:2]: row[2] for row in actual
    } == pytest.approx(model)


def test_terms_below_min_count_are_filtered_before_pairing(spark, monkeypatch):
    filtered_dfs = []
    original_screen = joins.MeasuredTable.screen
    monkeypatch.setattr(
        joins.MeasuredTable,
        "screen",
        lambda *args: filtered_dfs.append(original_screen(*args)) or filtered_dfs[-1],
    )
    title_pairs = [
        (["list", f"s{page_id}"], ["zoznam", f"t{page_id}"]) for page_id in range(200)
    ] + [(["list"], ["hárok"])] * 3
    actual = rows(
        lexicon.compute_term_associations(documents(spark, title_pairs), 3),
        "target_term",
        "together",
        "dice",
    )
    assert actual == [("hárok", 3, 6 / 206), ("zoznam", 200, 400 / 403)]
    assert filtered_dfs[-1].count() < 250
