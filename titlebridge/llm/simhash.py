"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if some bit-flipped variant lies halfway between them.
Each distinct fingerprint therefore emits its variants within half that distance, and fingerprints whose variants
collide in the shuffle are linked. Only a bounded number of fingerprints can emit a variant, so there are no hot keys.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlebridge.graph.components import connected_components
from titlebridge.llm.arrays import concat_ranges, run_offsets, splitmix64
from titlebridge.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Columns,
    concat_batches,
    pack_records,
    map_shards,
)
from titlebridge.llm.tables import settle, shard_count
from titlebridge.llm.words import text_version, words
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.scratch import materialize_with_count
from titlebridge.session import repartition_for_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_VARIANTS_PER_SHARD = 1_500_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, version, fingerprint`` for each distinct ``doc_id, text`` row.

    A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes. ASCII letters are
    lowercased first. A text shorter than ``shingle_words`` is a single shingle; a text with no words has fingerprint 0.
    """
    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        text_version(),
        words("text", lower=True).alias("words"),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("at") + offset) for offset in range(shingle_words))
    )
    hashed = tokenized.select("*", F.explode(starts).alias("at")).select(
        "doc_id",
        "version",
        F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
    )
    # Each sum packs two counters: bit i is counted in the low 32 bits, and bit i + 32 in the high 32 bits.
    bit_sums = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(2**32 + 1))
        for bit in range(32)
    ]
    bit_counts = hashed.groupBy("doc_id", "version").agg(
        F.count("*").alias("shingles"), F.array(*bit_sums).alias("tallies")
    )

    def append_majority_bits(acc, packed_counts):
        low, high = packed_counts.bitwiseAND(2**32 - 1), F.shiftrightunsigned(
            packed_counts, 32
        )
        low, high = (
            (2 * count > F.col("shingles")).cast("long") for count in (low, high)
        )
        return F.shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(F.shiftleft(high, 32))

    fingerprint = F.aggregate(
        F.reverse("tallies"), F.lit(0).cast("long"), append_majority_bits
    )
    return bit_counts.select("doc_id", "version", fingerprint.alias("fingerprint"))


def _bit_flip_masks(max_distance: int) -> tuple[np.ndarray, int]:
    """Return the XOR masks that generate a fingerprint's variants, and the number of masks within half the distance.

    An odd distance leaves a one-bit gap between two Hamming balls, which extra masks cover. Few are needed: most of
    the differing bits must fall in one 32-bit half of the fingerprint, so only flips within a half are enumerated.
    """
    radius = max_distance // 2
    ball_flips = [
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    ]
    extra_flips = [
        bits
        for start in (0, 32)
        for bits in combinations(range(start, start + 32), radius + 1)
    ]
    masks = [
        sum(1 << bit for bit in bits)
        for bits in ball_flips + extra_flips * (max_distance % 2)
    ]
    return np.array(masks, np.uint64).view(np.int64), len(ball_flips)


def links(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough verified ``src, dst`` edges to connect all fingerprints within ``max_distance`` of each other.

    The input must contain ``num_fingerprints`` distinct ``fingerprint`` values. Fingerprints that collide on a variant
    are each paired with the one nearest to that variant, rather than pairwise.
    """
    masks, ball_size = _bit_flip_masks(max_distance)
    num_shards = shard_count(
        fingerprints.sparkSession,
        num_fingerprints * (ball_size + len(masks)) // 2,
        _VARIANTS_PER_SHARD,
    )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_VARIANTS_PER_SHARD // len(masks), 1)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            # Of two fingerprints at an odd distance, exactly one has even parity, so only it needs the extra masks.
            counts = np.where(chunk["bits"].to_numpy() % 2, ball_size, len(masks))
            sources = np.repeat(chunk["fingerprint"].to_numpy(), counts)
            mask_ids = concat_ranges(0, counts)
            yield pack_records(
                splitmix64(sources ^ masks[mask_ids]) % num_shards, sources, mask_ids
            )

    def find_collisions(_: int, batches: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        sources, mask_ids = concat_batches(batches)
        variants = sources ^ masks[mask_ids]
        order = np.argsort(variants)
        variants = variants[order]
        mask_ids = mask_ids[order]
        offsets = run_offsets(variants)
        nearest_ids = np.repeat(
            np.minimum.reduceat(mask_ids, offsets[:-1]), np.diff(offsets)
        )
        # Skip pairs that flipped the same bit: they also collide on a variant on a shortest path between them.
        is_direct = (
            (mask_ids != nearest_ids)
            & (nearest_ids < ball_size)
            & (masks[mask_ids] & masks[nearest_ids] == 0)
        )
        endpoints = (
            variants[is_direct]
            ^ masks[np.stack([mask_ids[is_direct], nearest_ids[is_direct]])]
        )
        pairs = pa.table({"src": endpoints.min(axis=0), "dst": endpoints.max(axis=0)})
        yield from pairs.group_by(["src", "dst"], use_threads=False).aggregate(
            []
        ).to_batches()

    partitioned = repartition_for_parallelism(
        fingerprints.select("fingerprint", F.bit_count("fingerprint").alias("bits")),
        "fingerprint",
    )
    pairs = map_shards(
        partitioned.mapInArrow(emit_variants, PACKED_BATCH_SCHEMA),
        num_shards,
        find_collisions,
        "src BIGINT, dst BIGINT",
    ).distinct()
    return pairs.filter(
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, version, fingerprint, component_id`` for each distinct ``doc_id, text`` row.

    ``component_id`` is the smallest ID in the connected component formed by linking fingerprints within
    ``max_distance`` bits of each other. Null and empty texts have fingerprint 0 and are linked like any other.
    Different texts with the same ID each get a row. Rows with a null ID are linked too, but never supply the
    component ID. All shingles are used, regardless of text length. Other columns are ignored.
    """
    doc_fingerprints = settle(compute_fingerprints(docs, shingle_words))
    fingerprints, num_fingerprints = materialize_with_count(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        settle(links(fingerprints, num_fingerprints, max_distance))
    ).toDF("fingerprint", "component")
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = settle(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = labelled.join(prepare_for_skew_join(component_ids), "component")
    return doc_fingerprints.join(assignments, "fingerprint").select(
        "doc_id", "version", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`near_duplicates` component, preserving all columns.

    Each ID appears at most once, even if several input rows share it. Rows with a null ID are dropped.
    """
    components = near_duplicates(docs, shingle_words, max_distance)
    representatives = components.filter(F.col("doc_id") == F.col("component_id"))
    keys_to_keep = representatives.groupBy("doc_id").agg(
        F.min("version").alias("version")
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), text_version(), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(keys_to_keep, keys_to_keep.columns)
        .dropDuplicates(keys_to_keep.columns)
        .select("row.*")
    )
