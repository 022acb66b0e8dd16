"""An n-gram language model stored in memory-mapped Elias-Fano tries.

No n-grams are pruned. Probabilities are smoothed by interpolated absolute discounting down to add-one unigrams, and
quantised to one byte each on a logarithmic scale.

The model is partitioned into shards, each a trie whose levels are shared by all orders; :mod:`titlebridge.llm.contexts`
assigns n-grams to shards. To score texts, their n-grams are shuffled to their home shards. There each is looked up,
truncated and looked up again, and is only forwarded for a rare word's count or for a context split across many shards.
A task therefore maps the frequent words and few other files, regardless of model size. The shard count does not affect
the scores.

With a very large shard count, records are shuffled in multiple stages. The work then runs in sequential passes, each of
which releases its shuffle files, so that the extra stages need no extra disk space.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlebridge.llm.arrays import (
    distinct,
    groups,
    lexical_argsort,
    lengths_to_offsets,
    find_sorted_indices,
    fast_mod,
    splitmix64,
    stable_argsort,
    sums_by_key,
    slice_text_batches,
)
from titlebridge.llm.contexts import (
    HotContexts,
    count_hot_contexts,
    build_ngram_paths,
    truncate_context,
)
from titlebridge.llm.elias_fano import TrieLevel, build_trie_levels
from titlebridge.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Columns,
    aggregate_in_chunks,
    hops,
    iter_record_chunks,
    pack_records,
    map_shards,
)
from titlebridge.llm.shared_files import exists, map_arrays, create_folder, write_arrays
from titlebridge.llm.tables import (
    sort_for_determinism,
    settle,
    shard_count,
    get_shuffle_partitions,
    text_bytes,
)
from titlebridge.llm.vocabulary import (
    FREQUENT_WORDS,
    Vocabulary,
    build_vocabulary,
    is_rare,
)
from titlebridge.sources.files import FileSystemClient

ORDER = 3
DISCOUNT = 0.9

# A stored byte b encodes the probability 10 ** (-b * LOG10_STEP); the highest value is reserved for 0.
LOG10_STEP = 0.05
_ZERO_PROBABILITY_CODE = 255
_PROBABILITY_TABLE = np.append(
    10 ** (-LOG10_STEP * np.arange(_ZERO_PROBABILITY_CODE)), 0
)

_TEXT_BYTES_PER_SHARD = 6 * 1024 * 1024
_QUERY_CHUNK_SIZE = 1_000_000
_CACHE_CHUNK_QUERIES = 65_536
_QUERY_SKEW_SLACK = 16
# Maximum number of splits of a context that a task reads directly. Above this, queries are shuffled to the splits.
_PARTS_READ = 8
_MAX_OPEN_FILES = 16
# Within a trie, rare word ids come after the frequent word ranks and one id reserved for all other words.
_FIRST_RARE_ID = FREQUENT_WORDS + 2
# Log probabilities are summed as fixed-point integers, so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 2**30

_Arrays = dict[str, np.ndarray]


def _quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(-np.log10(probabilities) / LOG10_STEP), _ZERO_PROBABILITY_CODE - 1
    ).astype(np.uint8)


def _fixed_point_cost(log_probabilities: np.ndarray) -> np.ndarray:
    # Clamp, because quantisation error can push a probability slightly above 1.
    return np.rint(-np.minimum(log_probabilities, 0) * _FIXED_POINT_SCALE).astype(
        np.int64
    )


def _take_rows(columns: Columns, rows: np.ndarray) -> Columns:
    return (
        columns
        if len(rows) == len(columns[0])
        else [column.take(rows) for column in columns]
    )


def _encode_paths(
    path: Columns, rare_words: np.ndarray | None = None
) -> tuple[Columns, np.ndarray]:
    """Replace word codes with compact ids, and return the encoded paths and the sorted rare words that have an id.

    ``rare_words`` defaults to all rare words in ``path``.
    """
    encoded = [codes.astype(np.int32) for codes in path]
    rare_rows = [np.flatnonzero(is_rare(codes)) for codes in path]
    rare_codes, inverse = distinct(np.concatenate(list(map(np.take, path, rare_rows))))
    rare_words = rare_codes if rare_words is None else rare_words
    rare_ids = (_FIRST_RARE_ID + find_sorted_indices(rare_words, rare_codes)).take(
        inverse
    )
    for ids, rows, start in zip(
        encoded, rare_rows, lengths_to_offsets(list(map(len, rare_rows)))
    ):
        ids[rows] = rare_ids[start : start + len(rows)]
    return encoded, rare_words


def _distinct_paths(path: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Return the sorted distinct paths, the permutation that sorts the input, and the offsets of equal runs in it."""
    order = lexical_argsort(path)
    path = [ids.take(order) for ids in path]
    run_starts = np.flatnonzero(
        np.append(True, np.logical_or.reduce([ids[1:] != ids[:-1] for ids in path]))
    )
    return (
        [ids.take(run_starts) for ids in path],
        order,
        np.append(run_starts, len(order)),
    )


def _sum_counts_by_path(*columns: np.ndarray) -> Columns:
    """Group by path and sum the counts in the last column. The result is sorted by path."""
    encoded, rare_words = _encode_paths(columns[:-1])
    path, order, offsets = _distinct_paths(encoded)
    path = [ids.astype(np.int64) for ids in path]
    for codes in path:
        rare_rows = np.flatnonzero(codes >= _FIRST_RARE_ID)
        codes[rare_rows] = rare_words.take(codes.take(rare_rows) - _FIRST_RARE_ID)
    return [*path, np.diff(lengths_to_offsets(columns[-1].take(order)).take(offsets))]


def _pack_records(addresses: np.ndarray, columns: Columns) -> Iterator[pa.RecordBatch]:
    """Yield packed batches for records that are ordered by their first column.

    Records with rare words have wide codes, so they are packed separately, sorted by which columns hold those words.
    """
    rare_masks = sum(
        is_rare(column).view(np.uint8) << min(index, 7)
        for index, column in enumerate(columns)
    )
    rare_rows = np.flatnonzero(rare_masks)
    for rows in rare_rows.take(
        stable_argsort(rare_masks.take(rare_rows))
    ), np.flatnonzero(rare_masks == 0):
        yield pack_records(*_take_rows([addresses, *columns], rows), steady=0)


def _rebalance_queries(
    home_shards: np.ndarray, doc_ids: np.ndarray, num_home_shards: int, shards: int
) -> np.ndarray:
    """Return each query's target shard, salting skewed shards relative to an even spread over ``num_home_shards``.

    Any shard can answer any query, so a shard with n times the expected load has its queries spread over n shards.
    """
    _, inverse = distinct(home_shards)
    skew_factors = (
        np.maximum(np.bincount(inverse) - _QUERY_SKEW_SLACK, 0)
        * num_home_shards
        // len(home_shards)
    ).take(inverse)
    target_shards = home_shards.copy()
    skewed_rows = np.flatnonzero(skew_factors > 1)
    target_shards[skewed_rows] = (
        home_shards[skewed_rows]
        + splitmix64(doc_ids[skewed_rows]) % skew_factors[skewed_rows]
    ) % shards
    return target_shards


def _build_trie_arrays(
    path: Columns, counts: np.ndarray, split_totals: np.ndarray, discount: float
) -> _Arrays:
    """Build the trie levels, discounted n-gram probabilities and context backoff weights for sorted distinct paths.

    ``split_totals`` holds the total context count for n-grams whose context is split across shards, and 0 otherwise.
    """
    encoded, rare_words = _encode_paths(path)
    levels = build_trie_levels(encoded)
    contexts = levels[-1][0]
    totals = np.bincount(contexts, counts)
    arrays = {
        "rare_words": rare_words,
        "shares": _quantise_probabilities(
            (counts - discount) / np.maximum(totals[contexts], split_totals)
        ),
        "backoffs": _quantise_probabilities(discount * np.bincount(contexts) / totals),
    }
    for depth, level in enumerate(levels):
        arrays |= TrieLevel.encode(*level).arrays(f"level{depth}")
    return arrays


def _look_up_paths(trie: _Arrays, path: Columns) -> np.ndarray:
    """Look up sorted distinct paths and return a two-byte entry for each.

    The high byte encodes the discounted probability (zero if unseen), and the low byte the context's backoff weight.
    """
    nodes = np.zeros(1, np.int64)
    for depth, (parents, ids) in enumerate(build_trie_levels(path)):
        contexts = nodes[parents]
        nodes = TrieLevel.from_arrays(trie, f"level{depth}").children(contexts, ids)
    probability_codes = np.where(
        nodes >= 0, trie["shares"][nodes], _ZERO_PROBABILITY_CODE
    ).astype(np.int64)
    return probability_codes << 8 | np.where(
        contexts >= 0, trie["backoffs"][contexts], 0
    )


@dataclass(frozen=True)
class _Scorer:
    """The model state that tasks need to score texts."""

    vocabulary: Vocabulary
    contexts: HotContexts
    order: int

    def _file(self, name: str) -> _Arrays | None:
        path = f"{self.vocabulary.folder}/{name}.arrow"
        return map_arrays(path) if exists(path) else None

    def _entries(
        self, path: Columns, locations: Columns, file: Callable[[str], _Arrays | None]
    ) -> np.ndarray:
        """Return the :func:`_look_up_paths` entries of n-grams at ``locations``. Duplicates are looked up once."""
        (home_shards, split_rows, context_indices), entries = locations, np.full(
            len(path[0]), _ZERO_PROBABILITY_CODE << 8
        )
        for shard, rows in groups(home_shards):
            if trie := file(f"trie-{shard}"):
                queries, order, offsets = _distinct_paths(
                    _encode_paths(_take_rows(path, rows), trie["rare_words"])[0]
                )
                column_chunks = (
                    np.array_split(ids, len(ids) // _CACHE_CHUNK_QUERIES + 1)
                    for ids in queries
                )
                results = np.concatenate(
                    [_look_up_paths(trie, chunk) for chunk in zip(*column_chunks)]
                )
                entries[rows.take(order)] = np.repeat(results, np.diff(offsets))
        entries[split_rows] = (
            entries[split_rows] >> 8 << 8
            | file("backoffs")["backoffs"][context_indices]
        )
        return entries

    def _figures(self, *columns: np.ndarray) -> Columns:
        """Compute per-token metrics from entries and word codes: known-rare-word flag, base cost if rare, and cost."""
        *entries, word_codes = columns
        counts = self.vocabulary.counts(word_codes)
        is_rare_word = is_rare(word_codes)
        probabilities = self.vocabulary.probabilities(counts)
        base_costs = np.zeros_like(word_codes)
        base_costs[is_rare_word] = _fixed_point_cost(
            np.log10(probabilities[is_rare_word])
        )
        for entry in entries:
            probabilities = (
                _PROBABILITY_TABLE.take(entry >> 8)
                + _PROBABILITY_TABLE.take(entry & 255) * probabilities
            )
        return [
            np.minimum(counts, is_rare_word),
            base_costs,
            _fixed_point_cost(np.log10(probabilities)),
        ]

    def scores(self, docs_df: DataFrame, tasks: int) -> DataFrame:
        """Compute :meth:`NgramModel.scores` for one pass of documents, using ``tasks`` tasks per stage."""
        shards = self.vocabulary.shards

        # An address encodes a shard and the remaining context length; the highest addresses are document hash buckets.
        def pack_partial_scores(
            doc_ids: np.ndarray, *metrics: np.ndarray
        ) -> pa.RecordBatch:
            bucket_addresses = self.order * shards + splitmix64(doc_ids) % tasks
            return pack_records(
                bucket_addresses, doc_ids, *np.broadcast_arrays(*metrics), steady=0
            )

        def emit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                path, lengths = build_ngram_paths(
                    batch["text"], self.vocabulary, self.order
                )
                doc_ids = batch["doc_id"].to_numpy()
                doc_starts = lengths_to_offsets(lengths)[:-1]
                is_frequent = ~is_rare(path[-1])
                query_doc_ids = np.repeat(doc_ids, lengths)
                target_shards = _rebalance_queries(
                    self.contexts.locate(path)[0], query_doc_ids, shards, shards
                )
                yield from _pack_records(
                    (self.order - 1) * shards + target_shards, [query_doc_ids, *path]
                )
                base_log_probs = (
                    np.log10(
                        self.vocabulary.probabilities(
                            self.vocabulary.counts(path[-1] * is_frequent)
                        )
                    )
                    * is_frequent
                )
                known_counts = np.add.reduceat(is_frequent, doc_starts, dtype=np.int64)
                yield pack_partial_scores(
                    doc_ids,
                    lengths,
                    known_counts,
                    _fixed_point_cost(np.add.reduceat(base_log_probs, doc_starts)),
                    0,
                )

        def resolve_queries(
            context_length: int,
            file: Callable,
            doc_ids: np.ndarray,
            *columns: np.ndarray,
        ) -> Iterator[pa.RecordBatch]:
            """Replace each context word in a query with the entry of the n-gram that starts at that word."""
            if not context_length:
                doc_ids, *metrics = sums_by_key(doc_ids, *self._figures(*columns))
                yield pack_partial_scores(doc_ids, 0, *metrics)
                return
            path = truncate_context(columns, context_length)
            locations = self.contexts.locate(path)
            columns = [
                *columns[: context_length - 1],
                self._entries(path, locations, file),
                *columns[context_length:],
            ]
            if context_length > 1:
                home_shards, split_rows, context_indices = self.contexts.locate(
                    truncate_context(columns, context_length - 1)
                )
                split_counts = self.contexts.parts(context_indices)
                is_remote = np.zeros(len(home_shards), bool)
                num_home_shards, is_remote[split_rows] = (
                    split_counts.max(initial=1),
                    split_counts > _PARTS_READ,
                )
            else:
                home_shards = self.vocabulary.homes(path[-1])
                num_home_shards = shards
                is_remote = is_rare(path[-1])
            remote_rows = np.flatnonzero(is_remote)
            local_rows = np.flatnonzero(~is_remote)
            target_shards = _rebalance_queries(
                home_shards.take(remote_rows),
                doc_ids.take(remote_rows),
                num_home_shards,
                shards,
            )
            yield from _pack_records(
                (context_length - 1) * shards + target_shards,
                _take_rows([doc_ids, *columns], remote_rows),
            )
            yield from resolve_queries(
                context_length - 1, file, *_take_rows([doc_ids, *columns], local_rows)
            )

        def score_ngrams(
            address: int, parts: Iterator[Columns]
        ) -> Iterator[pa.RecordBatch]:
            context_length = address // shards
            file = lru_cache(_MAX_OPEN_FILES)(self._file)
            if context_length >= self.order:
                yield pack_partial_scores(*aggregate_in_chunks(parts, sums_by_key))
                return
            for chunk in iter_record_chunks(parts, _QUERY_CHUNK_SIZE):
                yield from resolve_queries(context_length, file, *chunk)

        def aggregate_scores(
            _: int, parts: Iterator[Columns]
        ) -> Iterator[pa.RecordBatch]:
            doc_ids, token_counts, known_counts, base_costs, costs = (
                aggregate_in_chunks(parts, sums_by_key)
            )
            scores = {
                "base_score": -base_costs / _FIXED_POINT_SCALE,
                "score": -costs / _FIXED_POINT_SCALE,
            }
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": token_counts, "n_known": known_counts}
                | scores
            )

        num_addresses = self.order * shards + tasks
        packed_df = sort_for_determinism(docs_df).mapInArrow(
            emit_queries, PACKED_BATCH_SCHEMA
        )
        for _ in range(self.order):
            packed_df = map_shards(
                packed_df, num_addresses, score_ngrams, PACKED_BATCH_SCHEMA, tasks
            )
        schema = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
        return map_shards(packed_df, num_addresses, aggregate_scores, schema, tasks)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a folder. Texts are tokenised into words, with A to Z lower-cased, plus an end token."""

    vocabulary: Vocabulary
    contexts: HotContexts
    order: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "NgramModel":
        fs = FileSystemClient(spark)
        metadata = json.loads(fs.read_text(f"{folder}/model.json"))
        folder = fs.qualified(folder)
        vocabulary = Vocabulary(folder, **metadata["words"])
        return cls(
            vocabulary,
            HotContexts(folder, vocabulary.shards, metadata["common"]),
            metadata["order"],
        )

    def scores(self, docs_df: DataFrame) -> DataFrame:
        """Score ``doc_id, text`` rows and return ``doc_id, n_tokens, n_known, base_score, score``.

        ``score`` is a text's log10 probability, and ``base_score`` is its unigram log10 probability. Null text is
        treated as empty and so has one token; long texts are not truncated. Metrics are summed over rows with the same
        id, rows with a null id are dropped, and other columns are ignored. A model trained on no data always scores 0.
        """
        scorer = _Scorer(self.vocabulary, self.contexts, self.order)
        num_partitions = get_shuffle_partitions(docs_df.sparkSession)
        valid_df = docs_df.select(F.col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        # More shards also mean more partial scores per document, and those go through every shuffle stage too.
        num_passes = hops(self.order * self.vocabulary.shards + num_partitions) ** 2
        if num_passes == 1:
            return scorer.scores(valid_df, num_partitions)
        pass_dfs = (
            valid_df.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_index
            )
            for pass_index in range(num_passes)
        )
        return reduce(
            DataFrame.union,
            (
                settle(scorer.scores(pass_df, ceil(num_partitions / num_passes)))
                for pass_df in pass_dfs
            ),
        )


def counted_ngrams(
    texts: pa.Array, vocabulary: Vocabulary, order: int
) -> Iterator[Columns]:
    """Yield the distinct n-grams in ``texts`` for each order above 1, with their counts as the last column."""
    path, lengths = build_ngram_paths(texts, vocabulary, order)
    counts = np.ones(lengths.sum(), np.int8)
    for context_length in range(order - 1, 0, -1):
        *path, counts = _sum_counts_by_path(
            *truncate_context(path, context_length), counts
        )
        yield [*path, counts]


def _build_tries(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    contexts: HotContexts,
    order: int,
    discount: float,
    lot: int,
    num_passes: int,
) -> DataFrame:
    """Write the tries of the shards assigned to pass number ``lot``.

    Returns each split context's index (``place``) and its number of distinct next words (``followers``) per shard.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for *path, counts in counted_ngrams(batch["text"], vocabulary, order):
                home_shards = contexts.locate(path)[0]
                home_shards, *columns = _take_rows(
                    [home_shards, *path, counts],
                    np.flatnonzero(fast_mod(home_shards, num_passes) == lot),
                )
                yield from _pack_records(home_shards // num_passes, columns)

    def build_trie(address: int, parts: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
        *path, counts = aggregate_in_chunks(parts, _sum_counts_by_path)
        (_, split_rows, context_indices), split_totals = contexts.locate(
            path
        ), np.zeros_like(counts)
        split_totals[split_rows] = contexts.crowded["totals"][context_indices]
        trie = _build_trie_arrays(path, counts, split_totals, discount)
        write_arrays(
            f"{vocabulary.folder}/trie-{address * num_passes + lot}.arrow", trie
        )
        yield pa.record_batch(
            list(np.unique(context_indices, return_counts=True)), ["place", "followers"]
        )

    num_addresses = ceil(vocabulary.shards / num_passes)
    tasks = ceil(get_shuffle_partitions(texts_df.sparkSession) / num_passes)
    packed_df = texts_df.mapInArrow(count_ngrams, PACKED_BATCH_SCHEMA)
    return settle(
        map_shards(
            packed_df,
            num_addresses,
            build_trie,
            "place BIGINT, followers BIGINT",
            tasks,
        )
    )


def train(
    docs_df: DataFrame, folder: str, order: int = ORDER, discount: float = DISCOUNT
) -> NgramModel:
    """Train a model on the full ``text`` of every row, including duplicates, and save it to a new folder."""
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    spark = docs_df.sparkSession
    texts_df = docs_df.select("text")
    folder = create_folder(spark, folder)
    shards = shard_count(
        spark, text_bytes(texts_df) * (order - 1) // 2, _TEXT_BYTES_PER_SHARD
    )
    vocabulary = build_vocabulary(texts_df, folder, shards)
    contexts = count_hot_contexts(texts_df, vocabulary, order)
    num_passes = hops(shards)
    pass_dfs = (
        _build_tries(
            texts_df, vocabulary, contexts, order, discount, pass_index, num_passes
        )
        for pass_index in range(num_passes)
    )
    follower_counts = (
        reduce(DataFrame.union, pass_dfs).groupBy("place").sum("followers").toArrow()
    )
    follower_counts = follower_counts.sort_by("place")[1].to_numpy()
    backoffs = _quantise_probabilities(
        discount * follower_counts / map_arrays(f"{folder}/contexts.arrow")["totals"]
    )
    write_arrays(f"{folder}/backoffs.arrow", {"backoffs": backoffs})
    vocabulary_metadata = {
        name: getattr(vocabulary, name)
        for name in ("shards", "types", "frequent", "tokens")
    }
    metadata = {"words": vocabulary_metadata, "common": contexts.common, "order": order}
    FileSystemClient(spark).publish_text(f"{folder}/model.json", json.dumps(metadata))
    return NgramModel(vocabulary, contexts, order)
