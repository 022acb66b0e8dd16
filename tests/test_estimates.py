"""Check that the approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows, get_sample_folder, create_duckdb_connection
from titlebridge.operators import similarity, sketches
from titlebridge.operators.backlinks import sample_for_review
from titlebridge.queries import auditing, estimates
from titlebridge.queries.sql import build_statement
from titlebridge.sources import schemas


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else get_sample_folder("sf0.01")


def exact(folder, sql):
    return create_duckdb_connection(folder).sql(sql).fetchall()


def test_distinct_titles(spark, folder):
    exact_rows = exact(
        folder,
        """SELECT target_lang, count(*), count(DISTINCT source_lang), count(DISTINCT target_title)
        FROM wiki_links WHERE target_title <> '' GROUP BY 1 ORDER BY 1""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert rows(estimates.approx_distinct_titles(spark, folder)) == expected


def assert_frequent_terms(actual, exact_counts):
    totals = Counter()
    for (lang, _), count in exact_counts.items():
        totals[lang] += count
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    } <= {row[:2] for row in actual}
    for lang, term, occurrences, total in actual:
        assert total == totals[lang]
        assert (
            0.008 * total
            <= occurrences
            <= exact_counts[lang, term]
            <= occurrences + 0.001 * total
        )


def test_frequent_terms(spark, folder):
    exact_rows = exact(
        folder,
        f"""WITH terms AS MATERIALIZED ({build_statement("text_terms")})
        SELECT target_lang, term FROM wiki_links JOIN terms ON text = target_title WHERE splitter = 'combined'""",
    )
    assert_frequent_terms(
        rows(estimates.approx_frequent_terms(spark, folder)), Counter(exact_rows)
    )


def test_frequent_terms_with_repeated_sketch_pruning(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TERMS_BEFORE_SHRINKING", 100)
    rng = Random(0)
    terms = [
        f"t{rng.randrange(30 if rng.random() < 0.3 else 50_000)}" for _ in range(80_000)
    ]
    links = create_df(
        spark,
        schemas.LINKS_SCHEMA,
        [("cs", page_id, "en", term) for page_id, term in enumerate(terms)],
    )
    assert_frequent_terms(
        rows(sketches.estimate_frequent_terms(links.repartition(2))),
        Counter(("en", term) for term in terms),
    )


def test_links_per_page(spark, folder):
    exact_rows = exact(
        folder,
        """SELECT lang, namespace_id, list(degree ORDER BY degree) FROM (
            SELECT *, (SELECT count(*) FROM wiki_links WHERE source_lang = lang AND page_id = p.page_id) AS degree
            FROM wiki_pages p
        ) GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    for row, (lang, namespace, degrees) in zip(
        rows(estimates.approx_links_per_page(spark, folder)), exact_rows, strict=True
    ):
        assert row[:4] == (lang, namespace, len(degrees), degrees[-1])
        for value, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert value in degrees
            assert bisect_left(degrees, value) / len(degrees) <= quantile + 0.002
            assert bisect_right(degrees, value) / len(degrees) >= quantile - 0.002


def test_dangling_screen(spark, folder):
    dangling = exact(
        folder,
        f"""SELECT target_lang, replace(target_title, ' ', '_'), count(*) FROM ({build_statement("ingest_links")})
        ANTI JOIN wiki_pages ON lang = target_lang AND title = replace(target_title, ' ', '_')
        WHERE target_title <> '' AND target_lang IN (SELECT lang FROM wiki_pages) GROUP BY 1, 2""",
    )
    flagged = rows(estimates.approx_dangling_screen(spark, folder))
    assert set(flagged) <= set(dangling)
    assert len(flagged) == len(set(flagged)) >= 0.98 * len(dangling)


def test_review_sample_sizes_and_weights(spark, folder):
    dead_backlinks = [
        row[:3] for row in exact(folder, build_statement("dead_backlinks"))
    ]
    sample = rows(auditing.audit_review_sample(spark, folder))
    sampled_keys = [(source, target, title) for source, target, _, title, *_ in sample]
    assert len(set(sampled_keys) & set(dead_backlinks)) == len(sampled_keys)
    assert [(*row[:3], *row[4:]) for row in sample] == [
        (*pair, i + 1, size, size / min(size, 10))
        for pair, size in sorted(Counter(row[:2] for row in dead_backlinks).items())
        for i in range(min(size, 10))
    ]


def test_review_sample_is_uniform_and_ignores_row_order(spark):
    titles = [
        ("cs", f"l{pair}", f"T{title}") for pair in range(1000) for title in range(20)
    ]
    dead_backlinks = create_df(
        spark, "source_lang STRING, target_lang STRING, source_title STRING", titles
    )
    sample = rows(sample_for_review(dead_backlinks))
    assert sample == rows(sample_for_review(dead_backlinks.orderBy(F.rand(1))))
    assert all(
        440 < count < 560 for count in Counter(row[3] for row in sample).values()
    )
