from collections import Counter, defaultdict
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, generate_text, split
from tests.support import rows, get_sample_folder
from titlebridge.llm import ngram_model, parcels, vocabulary
from titlebridge.llm.arrays import slice_text_batches
from titlebridge.llm.contexts import count_hot_contexts
from titlebridge.llm.ngram_model import DISCOUNT, LOG10_STEP, NgramModel

TRAINING_ROWS = EDGE_CASE_ROWS + [
    (doc_id, generate_text(doc_id, 80, 60).replace(" ", " of the ", 20))
    for doc_id in range(40)
]
SCORING_ROWS = TRAINING_ROWS + [
    (50, "never seen OF THE " + generate_text(50, 80, 60)),
    (51, "of the " * 20_000),
]


def tokens(text):
    return [*split(lower(text)), ""]


def ngrams(text, order):
    padded = [""] * (order - 1) + tokens(text)
    return [
        (tuple(padded[i : i + order - 1]), padded[i + order - 1])
        for i in range(len(padded) - order + 1)
    ]


def brute_force_scores(order):
    def quantize(probability):
        return 10 ** (round(log10(probability) / LOG10_STEP) * LOG10_STEP)

    unigram_counts = Counter()
    counts_by_context = defaultdict(Counter)
    for context, word in (
        ngram for _, text, *_ in TRAINING_ROWS for ngram in ngrams(text, order)
    ):
        unigram_counts[word] += 1
        for length in range(1, order):
            counts_by_context[context[-length:]][word] += 1
    totals = {context: counts.total() for context, counts in counts_by_context.items()}
    scores = defaultdict(lambda: [0] * 4)
    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
    for doc_id, text, *_ in SCORING_ROWS:
        for context, word in ngrams(text, order) if doc_id is not None else ():
            probability = unigram_prob = (unigram_counts[word] + 1) / smoothed_total
            for suffix in (
                context[-length:]
                for length in range(1, order)
                if context[-length:] in totals
            ):
                counts = counts_by_context[suffix]
                discounted_prob = (
                    quantize((counts[word] - DISCOUNT) / totals[suffix])
                    if counts[word]
                    else 0
                )
                probability = (
                    discounted_prob
                    + quantize(DISCOUNT * len(counts) / totals[suffix]) * probability
                )
            increments = (
                1,
                unigram_counts[word] > 0,
                log10(unigram_prob),
                min(log10(probability), 0),
            )
            scores[doc_id] = [sum(pair) for pair in zip(scores[doc_id], increments)]
    return sorted((doc_id, *metrics) for doc_id, metrics in scores.items())


@pytest.mark.parametrize(
    "order, shard_bytes, frequent_words",
    [(2, 10**9, 10**6), (3, 10**9, 10**6), (3, 4000, 500), (4, 8000, 20)],
)
def test_scores_match_brute_force_regardless_of_sharding(
    spark, tmp_path, monkeypatch, order, shard_bytes, frequent_words
):
    monkeypatch.setattr(ngram_model, "_TEXT_BYTES_PER_SHARD", shard_bytes)
    monkeypatch.setattr(ngram_model, "_PARTS_READ", 1)
    monkeypatch.setattr(vocabulary, "FREQUENT_WORDS", frequent_words)
    ngram_model.train(documents(spark, TRAINING_ROWS), str(tmp_path / "a model"), order)
    actual = rows(
        NgramModel.open(spark, str(tmp_path / "a model")).scores(
            documents(spark, SCORING_ROWS)
        )
    )
    assert actual == [pytest.approx(row, rel=1e-6) for row in brute_force_scores(order)]


def test_scores_match_brute_force_when_shard_count_exceeds_fan_out(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "_FAN_OUT", 8)
    monkeypatch.setattr(ngram_model, "shard_count", lambda *_: 11)
    monkeypatch.setattr(vocabulary, "FREQUENT_WORDS", 500)
    model = ngram_model.train(documents(spark, TRAINING_ROWS), str(tmp_path / "model"))
    assert rows(model.scores(documents(spark, SCORING_ROWS))) == [
        pytest.approx(row, rel=1e-6) for row in brute_force_scores(3)
    ]


def test_handles_empty_input_and_rejects_existing_folder(spark, tmp_path):
    model = ngram_model.train(documents(spark, []), str(tmp_path / "model"))
    assert rows(model.scores(documents(spark, [(1, "two words"), (2, None)]))) == [
        (1, 3, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert rows(model.scores(documents(spark, []))) == []
    with pytest.raises(FileExistsError):
        ngram_model.train(documents(spark, []), str(tmp_path))


@pytest.mark.parametrize("hot_pairs", [0, 300_000])
def test_shard_skew_is_at_most_four_times_mean_load(spark, tmp_path, hot_pairs):
    sample_df = spark.read.parquet(
        f"{get_sample_folder('sf0.1')}/documents.parquet"
    ).select("text")
    hot_rows = [
        (start, " ".join(f"of the w{start + offset}" for offset in range(1000)))
        for start in range(0, hot_pairs, 1000)
    ]
    texts_df = sample_df.union(documents(spark, hot_rows).select("text"))
    shard_loads = np.zeros(5000)
    vocab = replace(
        vocabulary.build_vocabulary(texts_df, str(tmp_path), 8), shards=len(shard_loads)
    )
    contexts = count_hot_contexts(texts_df, vocab, 3)
    for batch in slice_text_batches(texts_df.toArrow().to_batches()):
        for *path, _ in ngram_model.counted_ngrams(batch["text"], vocab, 3):
            shard_loads += np.bincount(
                contexts.locate(path)[0], minlength=len(shard_loads)
            )
    assert shard_loads.max() <= 4 * shard_loads.mean()


def test_encoding_reads_one_bounded_file_and_count_lookup_reads_only_its_shard(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vocabulary, "FREQUENT_WORDS", 50)
    vocab = vocabulary.build_vocabulary(
        documents(spark, TRAINING_ROWS), str(tmp_path), 16
    )
    opened_paths = []
    original_map_arrays = vocabulary.map_arrays
    monkeypatch.setattr(
        vocabulary,
        "map_arrays",
        lambda path: opened_paths.append(path) or original_map_arrays(path),
    )
    codes = vocab.codes(
        vocabulary.hash_tokens(
            pa.array(["one of", *(text for _, text, *_ in SCORING_ROWS)])
        )[0]
    )
    assert 0 < vocab.frequent <= 50 < vocab.types and len(opened_paths) == 1
    assert vocab.counts(codes[:2]).tolist() == [1, 800] and len(opened_paths) == 2
