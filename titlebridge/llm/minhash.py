"""Near-duplicate detection with one-permutation MinHash, optimal densification (Shrivastava, 2017) and LSH banding.

Each shingle is hashed once. The hash selects a signature bin, and each bin keeps its minimum hash; an empty bin copies
the first non-empty bin in its own probe order. Documents whose signatures match on a whole band share a bucket.
Identical shingle sets are deduplicated, and bucket members are compared on their full sets with the bucket's centre
only (a star graph), so a bucket of n documents costs n - 1 comparisons.

Two members can be similar even if neither is similar to the centre. To avoid missing those edges, buckets that still
span several connected components are resolved exactly by :mod:`titlebridge.llm.set_links`.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    slice_text_batches,
)
from titlebridge.llm.set_links import Linkage
from titlebridge.llm.tables import settle
from titlebridge.llm.words import Words, text_version
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.operators.ranking import best

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = Fraction(80, 100)
BINS_PER_BAND = 7
# Maximum probability that two sets exactly at the similarity threshold share no band. Determines the number of bands.
MISS_PROBABILITY = 1e-6

_SLICE_BYTES = 1024 * 1024
_SET_KEY = ["size", "digest_a", "digest_b"]


def compute_num_bands(similarity: Fraction, bins_per_band: int = BINS_PER_BAND) -> int:
    """Return the number of bands needed to keep the false negative rate within ``MISS_PROBABILITY``."""
    band_match_prob = min(float(similarity) ** bins_per_band, 1 - MISS_PROBABILITY)
    return int(np.ceil(np.log(MISS_PROBABILITY) / np.log1p(-band_match_prob)))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 63-bit shingle hashes in ascending order, and the per-text offsets."""
    tokens = Words.of(texts, lower=True)
    counts = np.maximum(tokens.counts - shingle_words + 1, tokens.counts > 0)
    word_hashes = tokens.hashes()
    starts = concat_ranges(tokens.offsets[:-1], counts)
    lengths = np.repeat(tokens.counts, counts)
    hashes = np.zeros(len(starts), np.int64)
    offsets = lengths_to_offsets(counts)
    for pos in range(shingle_words):
        hashes = np.where(
            pos < lengths,
            splitmix64(3 * hashes + word_hashes.take(starts + pos, mode="clip")),
            hashes,
        )
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.diff(hashes, prepend=-1) != 0
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def build_probe_orders(num_bins: int) -> np.ndarray:
    """Build the densification probe table: row ``n`` holds the bin that each bin probes on its ``n``-th attempt."""
    return np.argsort(
        splitmix64(np.arange(1, num_bins * num_bins + 1)).reshape(num_bins, num_bins),
        axis=0,
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return one densified signature row per set from :func:`compute_shingle_sets`; an empty set gives all -1."""
    sizes, num_bins = np.diff(offsets), len(probes)
    flat_bins = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + (
        (hashes >> 31) * num_bins >> 32
    )
    min_indexes = run_offsets(flat_bins)[:-1]
    min_hashes = np.full(len(sizes) * num_bins, -1)
    min_hashes[flat_bins[min_indexes]] = hashes[min_indexes]
    signatures = min_hashes.copy()
    rows, empty_bins = np.divmod(
        np.flatnonzero((min_hashes < 0) & np.repeat(sizes > 0, num_bins)), num_bins
    )
    rows *= num_bins
    for probe_bins in probes:
        probed_hashes = signatures[rows + empty_bins] = min_hashes[
            rows + probe_bins[empty_bins]
        ]
        rows = rows[probed_hashes < 0]
        empty_bins = empty_bins[probed_hashes < 0]
        if not len(rows):
            break
    return signatures.reshape(-1, num_bins)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, bins_per_band: int
) -> DataFrame:
    """Compute each text's shingle set ``size``, two checksums that identify the set, and its LSH ``buckets``."""

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = build_probe_orders(num_bands * bins_per_band)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hashes, offsets = compute_shingle_sets(batch["text"], shingle_words)
            buckets = np.arange(num_bands)
            for values in np.hsplit(
                compute_signatures(hashes, offsets, probes), bins_per_band
            ):
                buckets = splitmix64(3 * buckets + values)
            digests = (
                np.diff(lengths_to_offsets(values)[offsets])
                for values in (hashes, splitmix64(~hashes))
            )
            bucket_lists = to_list_array(
                num_bands * np.arange(len(batch) + 1), buckets.ravel()
            )
            yield pa.record_batch(
                [
                    batch["id"],
                    batch["version"],
                    np.diff(offsets),
                    *digests,
                    bucket_lists,
                ],
                col_names,
            )

    col_names = ["id", "version", *_SET_KEY, "buckets"]
    return texts.mapInArrow(
        sketch_texts, " BIGINT, ".join(col_names) + " ARRAY<BIGINT>"
    )


def _build_shingle_set_df(texts: DataFrame, shingle_words: int) -> DataFrame:
    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            hashes, offsets = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {"id": batch["id"], "elements": to_list_array(offsets, hashes)}
            )

    return texts.mapInArrow(list_shingles, "id BIGINT, elements ARRAY<BIGINT>")


def build_star_edges(members: DataFrame) -> DataFrame:
    """Return ``bucket, src, dst`` edges from the smallest ``id`` in each ``bucket`` to each of its other members."""
    centres = members.groupBy("bucket").agg(
        F.min("id").alias("src"), F.count("*").alias("members")
    )
    edges = members.join(settle(centres.filter(F.col("members") > 1)), "bucket").filter(
        F.col("id") != F.col("src")
    )
    return edges.select("bucket", "src", F.col("id").alias("dst"))


def _link_bucket_members(star_edges: DataFrame, linkage: Linkage) -> Linkage:
    """Verify the star edges, then link similar bucket members that are still in different components."""
    edges = settle(star_edges.groupBy("src", "dst").count())
    # Compare each member with its most frequent centre first; most other edges in a cluster then need no comparison.
    top_edges = best(edges, ["dst"], [F.desc("count"), "src"])
    linkage = linkage.with_confirmed(top_edges).with_confirmed(
        edges.join(top_edges, ["src", "dst"], "left_anti")
    )
    members = linkage.labelled(star_edges.select("bucket", F.col("dst").alias("id")))
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("apart"))
        .filter("apart")
    )
    return linkage.completed(
        star_edges.join(prepare_for_skew_join(unresolved), "bucket").select(
            F.col("dst").alias("id")
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: Fraction = SIMILARITY_THRESHOLD,
    bins_per_band: int = BINS_PER_BAND,
) -> DataFrame:
    """Return ``doc_id, version, n_shingles, component_id`` for each ``doc_id, text`` document.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A to Z lower-cased. A shorter
    text forms a single shingle, and long texts are not truncated. Documents are linked if the Jaccard similarity of
    their sets is at least ``similarity``, and ``component_id`` is the smallest id in the connected component.

    Null texts and texts without words have an empty set and no links. Rows are deduplicated by id, keeping the text
    with the smallest ``version``. Rows with a null id are dropped, other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < similarity <= 1 or min(shingle_words, bins_per_band) < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 1, and shingles and bands must not be empty"
        )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_version(), "text"
    ).dropna(subset="id")
    sketches = _compute_sketches(
        texts,
        shingle_words,
        compute_num_bands(similarity, bins_per_band),
        bins_per_band,
    )
    sketches = settle(best(sketches, ["id"], ["version"]))
    distinct_sets = settle(
        best(sketches.filter(F.col("size") > 0), _SET_KEY[::-1], ["id"])
    )

    star_edges = settle(
        build_star_edges(
            distinct_sets.select("id", F.explode("buckets").alias("bucket"))
        )
    )
    candidates = distinct_sets.join(
        star_edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "id"
    )
    candidate_texts = best(
        materialize_with_stats(candidates.select("id", "version")).join(
            texts, ["id", "version"]
        ),
        ["id"],
        ["version"],
    )
    linkage = _link_bucket_members(
        star_edges,
        Linkage.of(_build_shingle_set_df(candidate_texts, shingle_words), similarity),
    )

    labelled_df = sketches.join(
        linkage.labelled(distinct_sets).select(*_SET_KEY, "component"), _SET_KEY, "left"
    )
    result_df = labelled_df.select(
        "id", "version", "size", F.coalesce("component", "id")
    )
    return result_df.toDF("doc_id", "version", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: Fraction = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`find_near_duplicates` component: the one with the smallest id."""
    components = find_near_duplicates(docs, shingle_words, similarity)
    join_keys = ["doc_id", "version"]
    rows = docs.select(
        F.col("doc_id").cast("long"), text_version(), F.struct("*").alias("row")
    )
    return (
        rows.join(
            components.filter(F.col("doc_id") == F.col("component_id")), join_keys
        )
        .dropDuplicates(join_keys)
        .select("row.*")
    )
