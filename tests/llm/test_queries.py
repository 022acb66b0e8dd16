"""Test the corpus queries and pipeline on sample data, edge cases and empty tables."""

from hashlib import sha256
from html import unescape
from statistics import mean

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    documents,
    generate_text,
    split,
    write_tables,
)
from tests.support import assert_same_rows, rows, get_sample_folder
from titlebridge.llm import queries
from titlebridge.llm.sql import get_query_sql
from titlebridge.llm.tables import settle


def run_sql(folder, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    "name",
    ["substring_dedup", "benchmark_overlap", "nearest_vectors", "minhash_groups"],
)
def test_query_matches_reference_sql(spark, name):
    folder = get_sample_folder("sf0.001")
    assert_same_rows(
        getattr(queries, name)(spark, folder).toArrow(),
        run_sql(folder, get_query_sql(name)),
    )


def test_excludes_null_and_non_finite_vectors(spark, tmp_path):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    embeddings = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        *zip((100, 200, 300, 400), invalid_vectors),
    ]
    result_df = queries.nearest_vectors(
        spark, write_tables(tmp_path, embeddings=embeddings)
    )
    assert rows(result_df) == [(0, 1, 1, 1023 * 512)]


def test_extracts_article_text_from_sample_pages(spark):
    folder = get_sample_folder("sf0.01")
    article_expr = r"regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '<[^>]*>', ' ', 'g')"
    expected = run_sql(folder, f"SELECT {article_expr} FROM pages ORDER BY page_id")[
        0
    ].to_pylist()
    actual = rows(queries.html_extraction(spark, folder))
    assert [(text.split(), n_chars) for *_, text, n_chars in actual] == [
        (unescape(markup).split(), len(row[2]))
        for markup, row in zip(expected, actual, strict=True)
    ]


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores = queries.language_model_scores(
        spark, get_sample_folder("sf0.01")
    ).toPandas()
    assert scores.train_tokens[0] == scores[~scores.held_out].n_tokens.sum()
    assert (
        scores[scores.held_out].base_score.sum()
        < scores[scores.held_out].score.sum()
        < 0
    )


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark):
    folder = get_sample_folder("sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = rows(held_out_df, "toxic", "predicted")
    assert mean(predicted for toxic, predicted in outcomes if toxic) > 0.85
    assert mean(predicted for toxic, predicted in outcomes if not toxic) < 0.01


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark, tmp_path):
    records = [
        (doc_id, "word " * 130, source)
        for doc_id, source in enumerate(["Z", "a", "é", None])
    ]
    actual = rows(
        queries.source_mix(spark, write_tables(tmp_path, documents=records)),
        "doc_id",
        "target",
        "taken",
    )
    assert actual == [
        (doc_id, 40 * weight, 40 * weight) for doc_id, weight in enumerate([5, 2, 1, 5])
    ]


def test_secrets_are_counted_and_listed_by_kind(spark, tmp_path):
    fake_secret = "token=" + "a1" * 12
    actual = rows(
        queries.secret_spans(
            spark, write_tables(tmp_path, documents=[(1, fake_secret), (2, None)])
        )
    )
    expected_spans = "assign:0:30,hex:6:30"
    assert actual[0][:5] == (
        1,
        1,
        0,
        1,
        sha256(expected_spans.encode()).hexdigest(),
    ) and actual[0][5].startswith(expected_spans)
    assert actual[1] == (2, 0, 0, 0, sha256().hexdigest(), "")


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    question = generate_text(99, 20, 10**4)
    fake_insult = " snarfing grumbler"
    clean_rows = [
        (doc_id, generate_text(100 + doc_id, 60), "ab"[doc_id % 2])
        for doc_id in range(100)
    ]
    toxic_rows = [
        (doc_id, generate_text(100 + doc_id, 60) + fake_insult, "a")
        for doc_id in range(100, 130)
    ]
    injected_rows = [
        (130, clean_rows[0][1], "b"),
        (131, f"{generate_text(231, 30)} {question}", "a"),
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 130, 2)] + [
        (1, None),
        (None, 1),
    ]
    folder = write_tables(tmp_path, labels=labels, benchmark=[(1, question)])
    docs = input_df = documents(
        spark, clean_rows + toxic_rows + injected_rows + EDGE_CASE_ROWS
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = settle(stage(spark, docs, folder))
        outputs.append(rows(docs))
    non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids, written_ids = (
        [row[0] for row in output] for output in outputs
    )
    assert set(non_toxic_ids) == {
        row[0] for row in clean_rows + injected_rows + EDGE_CASE_ROWS
    }
    assert deduplicated_ids == [
        -5,
        *range(100),
        131,
        900,
        903,
        904,
        905,
        906,
        907,
        2**62,
    ]
    assert decontaminated_ids == [
        doc_id for doc_id in deduplicated_ids if doc_id != 131
    ]
    words_before_mix, words_after_mix = (
        sum(len(split(row[1])) for row in output) for output in outputs[2:4]
    )
    assert (
        words_after_mix == pytest.approx(words_before_mix, abs=3)
        and mixed_ids.count(2**62) == 3
    )
    assert written_ids == mixed_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(spark, write_tables(tmp_path), str(tmp_path / "tokens"))
        )
        == []
    )
    assert (tmp_path / "tokens" / "manifest").exists()
