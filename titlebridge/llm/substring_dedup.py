"""Substring deduplication: remove passages found in an earlier document, using a compacted De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a walk in the graph.

1. A prefilter on short fingerprints selects candidate duplicate edges, with no false negatives and few false positives.
2. Passages made of consecutive candidate edges are extracted by their word offsets and deduplicated.
3. A node is a junction if walks merge, branch, start or end there. Joining the junctions to the walks splits the walks
   into unitigs, the graph's nonbranching paths (as in TwoPaCo: Minkin, Pham and Medvedev, 2017). A walk that enters a
   unitig follows it to its end, so all edges of a unitig occur in the same documents.
4. Each unitig is verified by the SHA-256 of the words at its offsets, and assigned to the first document that
   actually contains those words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    ranges_to_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    slice_text_batches,
)
from titlebridge.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Columns,
    concat_batches,
    pack_records,
    map_shards,
)
from titlebridge.llm.tables import sort_for_determinism, settle, shard_count, text_bytes
from titlebridge.llm.words import Words, text_version, words
from titlebridge.operators.joins import prepare_for_skew_join

WINDOW_WORDS = 13

_TEXT_BYTES_PER_SHARD = 8 * 1024 * 1024
_FINGERPRINTS = 2**32 - 1
_KNOWN_DUPLICATE = 0
_ROLLING_MULTIPLIER = 0x2545F4914F6CDD1D


def _edge_hashes(word_hashes: np.ndarray, window: int) -> np.ndarray:
    rolling_hashes = np.zeros(max(len(word_hashes) - window + 1, 0), np.int64)
    for offset in range(window):
        rolling_hashes *= _ROLLING_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    return splitmix64(rolling_hashes)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each duplicated key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[match_indices]] = True
    return is_duplicate, is_redundant


def _find_candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, runs``: the first and last position of each run of edges that may be duplicated in the corpus."""
    num_shards = shard_count(docs.sparkSession, text_bytes(docs), _TEXT_BYTES_PER_SHARD)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokenized = Words.of(batch["text"])
            counts = np.maximum(tokenized.counts - window + 1, 0)
            hashes = _edge_hashes(tokenized.hashes(), window)[
                concat_ranges(tokenized.offsets[:-1], counts)
            ]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
            positions = concat_ranges(0, counts)
            # To avoid skew, send each edge to its hash shard only once per slice. Edges duplicated within the slice
            # need no further match, so they are partitioned by document.
            is_duplicate, is_redundant = _find_duplicate_keys(hashes)
            distinct_indices = np.flatnonzero(~is_redundant)
            duplicate_indices = np.flatnonzero(is_duplicate)
            quotients, shard_ids = np.divmod(hashes[distinct_indices], num_shards)
            indices = np.append(distinct_indices, duplicate_indices)
            yield pack_records(
                np.append(
                    shard_ids, splitmix64(doc_ids[duplicate_indices]) % num_shards
                ),
                np.append(
                    1 + quotients % _FINGERPRINTS,
                    np.full(len(duplicate_indices), _KNOWN_DUPLICATE),
                ),
                doc_ids[indices],
                positions[indices],
            )

    def filter_candidate_edges(
        _: int, batches: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        fingerprints, doc_ids, positions = concat_batches(batches)
        is_candidate = _find_duplicate_keys(fingerprints)[0] | (
            fingerprints == _KNOWN_DUPLICATE
        )
        yield pack_records(
            splitmix64(doc_ids[is_candidate]) % num_shards,
            doc_ids[is_candidate],
            positions[is_candidate],
        )

    def merge_into_runs(_: int, batches: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        doc_ids, positions = concat_batches(batches)
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        packed_positions = np.sort(doc_indices << 32 | positions)
        is_run_start = np.diff(packed_positions, prepend=-2) > 1
        run_starts = packed_positions[is_run_start]
        run_ends = packed_positions[np.roll(is_run_start, -1)]
        runs = pa.StructArray.from_arrays(
            [run_starts.astype(np.int32), run_ends.astype(np.int32)], ["first", "last"]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "runs": to_list_array(run_offsets(run_starts >> 32), runs),
            }
        )

    candidates = map_shards(
        sort_for_determinism(docs).mapInArrow(emit_edges, PACKED_BATCH_SCHEMA),
        num_shards,
        filter_candidate_edges,
        PACKED_BATCH_SCHEMA,
    )
    return map_shards(
        candidates,
        num_shards,
        merge_into_runs,
        "doc_id BIGINT, runs ARRAY<STRUCT<first: INT, last: INT>>",
    )


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _slice_words(start: Column, stop: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, stop - start), " ")


def _extract_candidate_passages(
    docs: DataFrame, runs: DataFrame, window: int
) -> DataFrame:
    """Return ``doc_id, version, start, stop, passage, digest`` for each run of edges that passed the prefilter."""
    candidate_docs = docs.join(runs, "doc_id").select(
        "doc_id", text_version(), words("text").alias("words"), "runs"
    )
    start = F.col("first")
    stop = F.least(F.col("last") + window, F.size("words"))
    passages = candidate_docs.select(
        "doc_id", "version", "words", F.inline("runs")
    ).filter(stop - start >= window)
    passage = _slice_words(start, stop).alias("passage")
    passages = passages.select(
        "doc_id", "version", start.alias("start"), stop.alias("stop"), passage
    )
    return passages.withColumn("digest", _digest("passage"))


def split_into_unitigs(walks: DataFrame, window: int) -> DataFrame:
    """Split walks (``walk, owner, passage``) at the junctions of their De Bruijn graph.

    Returns ``walk, owner, start, stop, unitig``: each unitig's word offsets in the passage and the digest of its words.
    """
    walks = walks.select("walk", "owner", F.split("passage", " ").alias("words"))
    position = F.col("at")
    last_node = F.size("words") - window + 1
    visits = walks.select(
        "walk", "words", F.explode(F.sequence(F.lit(0), last_node)).alias("at")
    ).select(
        "walk",
        "at",
        F.xxhash64(F.slice("words", position + 1, window - 1)).alias("node"),
        F.xxhash64(
            F.get("words", position - 1), F.get("words", position + window - 1)
        ).alias("route"),
        ((position == 0) | (position == last_node)).alias("is_end"),
    )
    is_junction = F.bool_or("is_end") | (F.min("route") != F.max("route"))
    junctions = (
        visits.groupBy("node")
        .agg(is_junction.alias("is_junction"))
        .filter("is_junction")
    )
    split_points = visits.join(
        prepare_for_skew_join(junctions), "node", "left_semi"
    ).groupBy("walk")
    walks_with_splits = walks.join(
        split_points.agg(F.sort_array(F.collect_list("at")).alias("cuts")), "walk"
    )
    segments = walks_with_splits.select(
        "*",
        F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("place", "start"),
    )
    stop = F.get("cuts", F.col("place") + 1) + window - 1
    unitig = _digest(_slice_words(F.col("start"), stop))
    return segments.select(
        "walk", "owner", "start", stop.alias("stop"), unitig.alias("unitig")
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id, version, start, stop``, with zero-based word offsets and an exclusive ``stop``. Spans may overlap,
    and together they cover every such repeated window.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    passages = settle(
        _extract_candidate_passages(
            docs, settle(_find_candidate_runs(docs, window)), window
        )
    )
    distinct_passages = passages.groupBy("digest", "passage").agg(
        F.min("doc_id").alias("owner")
    )
    walks = settle(
        distinct_passages.withColumn("walk", F.monotonically_increasing_id())
    )
    unitigs = settle(split_into_unitigs(walks, window))
    owner_bounds = unitigs.groupBy("unitig").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    shared_unitigs = prepare_for_skew_join(
        owner_bounds.filter(F.col("first") < F.col("last"))
    )
    repeats_by_walk = (
        unitigs.join(shared_unitigs, "unitig")
        .filter(F.col("first") < F.col("owner"))
        .groupBy("walk")
    )
    repeats_by_walk = repeats_by_walk.agg(
        F.collect_list(F.struct("start", "stop")).alias("borrowed")
    )
    annotated = passages.join(
        walks.select("digest", "walk", "owner").join(repeats_by_walk, "walk", "left"),
        "digest",
    )
    full_span = F.array(
        F.struct(
            F.lit(0).alias("start"), (F.col("stop") - F.col("start")).alias("stop")
        )
    )
    duplicate_spans = F.when(F.col("doc_id") > F.col("owner"), full_span).otherwise(
        F.col("borrowed")
    )
    spans = annotated.select(
        "doc_id", "version", "start", F.explode(duplicate_spans).alias("span")
    )
    doc_offsets = [
        (F.col("start") + F.col("span")[field]).alias(field)
        for field in ("start", "stop")
    ]
    return spans.select("doc_id", "version", *doc_offsets)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        tokenized = Words.of(batch["text"])
        base_offsets = np.repeat(
            tokenized.offsets[:-1],
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, stops = (
            base_offsets + bounds.to_numpy()
            for bounds in batch["spans"].flatten().flatten()
        )
        drop_mask = ranges_to_mask(len(tokenized.starts), starts, stops)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": tokenized.texts_without(drop_mask),
                "n_words": tokenized.counts,
                "n_removed": np.diff(lengths_to_offsets(drop_mask)[tokenized.offsets]),
            }
        )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each ``doc_id, text`` row.

    Returns ``doc_id, text, n_words, n_removed``. All windows are matched against the original input, and the remaining
    words keep their formatting. Null texts become empty. Repeats within a single document and texts shorter than a
    window are kept. Rows that share an ID are not deduplicated against each other, and each gets its own result. Rows
    with a null ID are excluded from matching and returned intact. A very long text is processed in full, in its own
    slice. Other columns are ignored.
    """
    spans = find_repeated_spans(docs, window).groupBy("doc_id", "version")
    spans = settle(spans.agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text", text_version())
    docs_with_spans = keyed_docs.join(spans, ["doc_id", "version"], "left")
    return docs_with_spans.mapInArrow(
        _remove_spans, "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT"
    )
