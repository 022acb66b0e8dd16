"""Each corpus query against a plain Python statement of its result, on odd rows.

All texts here, the insults and secrets included, are made up for the tests.
"""

import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from math import floor, isfinite, log10
from operator import mul
from zlib import crc32

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    components,
    lower,
    generate_text,
    shingles,
    split,
    write_tables,
)
from tests.support import rows
from titlebridge.llm import queries
from titlebridge.llm.token_files import SequenceDataset

QUESTION = generate_text(98, 14, 10**4)
PASSAGE = generate_text(97, 30, 10**4)
SECRETS = f"é API_Key: '{'0a' * 14}' AKIA{'Z' * 16} token=short passwd = abc.123"

DOCS = [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (None, 907)]
DOCS += [
    (number, generate_text(100 + number, 40), "ab"[number % 2]) for number in range(80)
]
DOCS += [
    (number, f"{generate_text(100 + number, 40)} snarfing grumbler", "a")
    for number in range(80, 110)
]
DOCS += [
    (110, generate_text(100, 40), "b"),
    (111, f"{generate_text(101, 40)} more", "b"),
    (112, f"So? {QUESTION.upper()}!", "a"),
]
DOCS += [
    (113, f"{PASSAGE}\n{SECRETS}", "Z"),
    (114, f"{generate_text(214, 9)}\t{PASSAGE} {QUESTION}", None),
]
TEXTS = {doc_id: text or "" for doc_id, text, _ in sorted(DOCS)}
LABELS = [(number, int(number >= 80)) for number in range(110)]
BENCHMARK_ITEMS = [(10, QUESTION), (9, "so"), (3, None), (4, "?!")]
EMBEDDINGS = {
    0: [1.0, 0],
    1: [3e6, 0],
    2: [0.5, 0],
    100: [0, 3e6],
    -200: [-0.25, 2**-12],
    300: None,
    400: [None, 1.0],
}
EMBEDDINGS |= {500: [float("nan"), 0], 3: [float("inf"), 0]} | {
    number: [number % 3, 1] for number in range(4, 20)
}
TABLES = {
    "documents": DOCS,
    "labels": LABELS,
    "benchmark": BENCHMARK_ITEMS,
    "embeddings": list(EMBEDDINGS.items()),
    "pages": [
        (1, "a", "<nav>Menu</nav><h1>😀 &amp; co</h1><p>One,\n two.<p>Three."),
        (2, None, None),
    ],
}


def digest(parts, separator=","):
    return sha256(separator.join(parts).encode()).hexdigest()


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return [
        [*encoded.ids, 1]
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def substring_dedup():
    seen = set()
    for doc_id, words in zip(TEXTS, map(split, TEXTS.values())):
        own = sliding_windows(words, 13)
        removed = {
            start + step
            for start, window in enumerate(own)
            if window in seen
            for step in range(13)
        }
        seen.update(own)
        yield doc_id, len(words), len(removed), digest(
            (w for at, w in enumerate(words) if at not in removed), " "
        )


def html_extraction():
    text = "😀 & co\n\nOne, two.\n\nThree."
    return [(1, "a", text, len(text)), (2, None, "", 0)]


def language_model_scores():
    tokens = {doc_id: [*split(lower(text)), None] for doc_id, text in TEXTS.items()}
    counts = Counter(
        token for doc_id, own in tokens.items() if fold(doc_id, 7) != 2 for token in own
    )
    for doc_id, own in tokens.items():
        base = sum(log10(counts[token] + 1) for token in own) - len(own) * log10(
            counts.total() + len(counts) + 1
        )
        known = sum(token in counts for token in own)
        yield doc_id, fold(doc_id, 7) == 2, len(
            own
        ), known, counts.total(), pytest.approx(base)


def source_mix():
    sizes, targets = (
        Counter(source for _, text, source in DOCS for _ in split(text)),
        {},
    )
    weights = dict(zip(["Z", "a", "b", "é", None], [5, 2, 1, 5, 2]))
    while weights:
        left = sizes.total() - sum(targets.values())
        shares = {
            source: left * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets |= {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return [
        (doc_id, len(split(text)), sizes[own], pytest.approx(targets[own]))
        for doc_id, text, own in sorted(DOCS)
    ]


def nearest_vectors():
    finite = {
        key: own
        for key, own in EMBEDDINGS.items()
        if own and None not in own and all(map(isfinite, own))
    }
    vectors = {key: [floor(1024 * x) for x in own] for key, own in finite.items()}
    for query_id in sorted(key for key in vectors if key % 100 == 0):
        costs = [
            (-sum(map(mul, vectors[query_id], own)), key)
            for key, own in vectors.items()
            if key != query_id
        ]
        yield from (
            (query_id, rank, key, -cost)
            for rank, (cost, key) in enumerate(sorted(costs)[:10], 1)
        )


def token_files():
    start = 0
    for doc_id, ids in zip(TEXTS, encode_texts(list(TEXTS.values()))):
        yield doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def toxicity_scores():
    return [(doc_id, fold(doc_id, 5) == 0) for doc_id in TEXTS]


def secret_spans():
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [
        ("assign", assign, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for doc_id, text in TEXTS.items():
        spans = sorted(
            (found.start(), number, f"{kind}:{found.start()}:{found.end()}")
            for number, (kind, pattern, group, shortest) in enumerate(kinds)
            for found in re.finditer(pattern, text)
            if len(found[group]) >= shortest
        )
        counts = (sum(span[1] == number for span in spans) for number in range(3))
        yield doc_id, *counts, digest(span[2] for span in spans)


def benchmark_overlap():
    def words_of(text):
        return split(lower(text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    items = {
        str(item_id): words
        for item_id, text in BENCHMARK_ITEMS
        if (words := words_of(text))
    }
    for doc_id, words in zip(TEXTS, map(words_of, TEXTS.values())):
        hits = [
            (item_id, start + step)
            for item_id, item in items.items()
            for start, window in enumerate(sliding_windows(words, min(len(item), 10)))
            if window in sliding_windows(item, len(window))
            for step in range(len(window))
        ]
        found = {hit[0] for hit in hits}
        places = {hit[1] for hit in hits}
        yield doc_id, len(words), len(places), len(found), digest(sorted(found)), bool(
            hits
        )


def simhash_groups():
    def fingerprint(text):
        hashes = [
            xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)
        ]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    printed = {doc_id: fingerprint(text) for doc_id, text in TEXTS.items()}
    names = components(printed, lambda one, other: (one ^ other).bit_count() <= 3)
    return [(doc_id, f"{printed[doc_id]:016x}", names[doc_id]) for doc_id in TEXTS]


def minhash_groups():
    sets = {doc_id: set(shingles(text, 3)) for doc_id, text in TEXTS.items()}
    names = components(
        sets, lambda one, other: one and 100 * len(one & other) >= 85 * len(one | other)
    )
    return [
        (doc_id, len(sets[doc_id]), names[doc_id], doc_id == names[doc_id])
        for doc_id in TEXTS
    ]


REFERENCE_IMPLEMENTATIONS = [
    minhash_groups,
    substring_dedup,
    html_extraction,
    language_model_scores,
    source_mix,
    nearest_vectors,
    token_files,
    toxicity_scores,
    secret_spans,
    benchmark_overlap,
    simhash_groups,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    """The rows of each query. Small jobs mostly wait, so several run side by side."""

    def run(plain):
        return rows(getattr(queries, plain.__name__)(spark.newSession(), folder))

    with ThreadPoolExecutor(4) as pool:
        return {plain: pool.submit(run, plain) for plain in REFERENCE_IMPLEMENTATIONS}


@pytest.mark.parametrize("plain", REFERENCE_IMPLEMENTATIONS)
def test_the_columns_that_can_be_stated(results, plain):
    expected = list(plain())
    assert [row[: len(expected[0])] for row in results[plain].result()] == expected


def test_no_secret_is_listed_twice(results):
    (spans,) = [
        row[-1].split(",") for row in results[secret_spans].result() if row[0] == 113
    ]
    places = Counter(span.partition(":")[2] for span in spans)
    assert len(spans) >= 4 and all(
        places[span[4:]] == 1 for span in spans if span.startswith("crf:")
    )


def test_held_out_labels_have_no_say_in_any_score(spark, results, tmp_path):
    flipped = [(doc_id, toxic ^ (fold(doc_id, 5) == 0)) for doc_id, toxic in LABELS]
    found = rows(
        queries.toxicity_scores(
            spark, write_tables(tmp_path, documents=DOCS, labels=flipped)
        )
    )
    assert flipped != LABELS and found == [
        pytest.approx(row) for row in results[toxicity_scores].result()
    ]


def test_the_pipeline_writes_the_tokens_of_what_all_its_stages_keep(
    spark, tmp_path, monkeypatch
):
    def noting_the_mix(spark, docs, *arguments):
        mixed.extend(rows(docs, "doc_id", "text", "n_chars"))
        return corpus_pipeline.write_tokens(spark, docs, *arguments)

    mixed = []
    folder = write_tables(tmp_path, **TABLES)
    table = pq.read_table(tmp_path / "documents.parquet")
    sized = table.append_column("n_chars", pc.utf8_length(table["text"]).cast("int64"))
    pq.write_table(sized, tmp_path / "documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:-1], ("token_output", noting_the_mix)],
    )
    report = rows(
        corpus_pipeline.run(spark, folder, str(tmp_path / "tokens")),
        "doc_id",
        "n_tokens",
        "ids_crc32",
    )

    doc_ids, texts, lengths = zip(*mixed)
    assert set(doc_ids) >= {*range(80), 113} and not set(doc_ids) & {
        *range(80, 111),
        112,
        114,
    }
    assert list(map(len, texts)) == list(lengths) and set(texts) - set(TEXTS.values())
    encoded = [np.array(ids, "<u4") for ids in encode_texts(list(texts))]
    assert report == sorted(
        (doc_id, len(ids), crc32(ids.tobytes()))
        for doc_id, ids in zip(doc_ids, encoded)
    )
    assert (
        SequenceDataset(str(tmp_path / "tokens"))[0][0][: len(encoded[0])].tolist()
        == encoded[0].tolist()
    )
