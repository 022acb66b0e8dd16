from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, generate_text, split
from tests.support import create_df, rows
from titlebridge.llm.simhash import drop_near_duplicates, links, near_duplicates

BASE_TEXT = generate_text(7, 1500)
RECORDS = EDGE_CASE_ROWS + [
    (doc_id, f"{BASE_TEXT} {generate_text(doc_id, doc_id)}") for doc_id in range(40)
]


def fingerprint(text):
    words = split(lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def brute_force_components(nodes, radius):
    return components(
        nodes, [pair for pair in combinations(nodes, 2) if distance(*pair) <= radius]
    )


def test_components_match_brute_force(spark):
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text in {record[:2] for record in RECORDS}
    ]
    groups = brute_force_components({value for _, value in fingerprints}, 3)
    assert max(map(len, groups.values())) > 5
    expected = [
        (
            doc_id,
            value,
            min(
                other_id
                for other_id, other_value in fingerprints
                if other_value in groups[value] and other_id is not None
            ),
        )
        for doc_id, value in fingerprints
    ]
    actual = rows(
        near_duplicates(documents(spark, RECORDS)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == Counter(expected)


@pytest.mark.parametrize("radius", range(5))
def test_links_preserve_components_regardless_of_which_bits_differ(spark, radius):
    rng, fingerprints = Random(radius), set()
    for cluster in range(150):
        center, bits = rng.getrandbits(64), rng.sample(range(64), 64 if cluster else 9)
        for _ in range(2 if cluster else 150):
            fingerprints |= {
                center,
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5))),
            }
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = rows(
        links(
            create_df(spark, "fingerprint BIGINT", zip(fingerprints)),
            len(fingerprints),
            radius,
        )
    )
    assert all(distance(*edge) <= radius for edge in edges)
    assert components(fingerprints, edges) == brute_force_components(
        fingerprints, radius
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, EDGE_CASE_ROWS + [(doc_id, BASE_TEXT) for doc_id in range(10, 200)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == list(
        zip([-5, 10, 900, 903, 904, 905, 906, 907, 2**62])
    )
    assert rows(deduplicated_df.filter("doc_id = 907"), "text") == [
        (generate_text(4, 50),)
    ]


def test_handles_empty_input(spark):
    assert rows(near_duplicates(documents(spark, []))) == []
