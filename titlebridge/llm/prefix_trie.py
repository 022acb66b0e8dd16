"""Prefix trie over conversation turns, built as a burst trie (Heinz, Zobel and Williams, 2002).

It shows which prefixes many conversations share, and how much a trainer or cache saves by processing each only once.

A turn is identified by a 128-bit digest of its role and text, and a conversation is encoded as the concatenation of
its turn ids, its *path*. Paths are deduplicated. The root is a *head* node, and each head has one *container* of
suffixes per next turn. A container with too many suffixes bursts: it becomes a head with containers of its own. The
remaining containers are repartitioned, sorted, and converted to nodes in a single scan. Head statistics are computed
with aggregations, so a prefix shared by most conversations does not skew the work onto a single task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import reduce
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlebridge.llm.tables import settle
from titlebridge.operators.joins import prepare_for_skew_join
from titlebridge.scratch import materialize_with_count, materialize_with_metrics

MAX_CONTAINER_SUFFIXES = 64

# Binary layout of a turn in a path: its digest, followed by the byte length of its text.
_DIGEST_BYTES, _TURN_BYTES = 16, 20
# Trie levels burst per pass. The stride doubles after each pass, so a long shared prefix needs few passes.
_FIRST_STRIDE, _LONGEST_STRIDE = 4, 256
_NODES_PER_BATCH = 50_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are distinct prefixes of ``depth`` turns. A node's members are the conversations with its prefix.

    Attributes:
        nodes: One row per node, keyed by ``conv_id`` (the smallest member id) and ``depth``. Other columns are
            ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``, ``n_leaves`` (leaves in
            the subtree), ``text_bytes`` (size of the last turn), ``saved_bytes`` (bytes saved across the subtree by
            processing shared turns once) and ``end_id`` (the smallest member id that ends at this node, if any).
        ends: One ``conv_id, end_id`` row per conversation, where ``end_id`` is the join key to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


@dataclass(slots=True)
class _Node:
    conv_id: int
    depth: int
    text_bytes: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    end_id: int | None = None


_NODE_FIELDS = [field.name for field in fields(_Node)]


def turn_id(role: Column | str = "role", text: Column | str = "text") -> Column:
    """Return the fixed-width binary id that represents a turn in a path. A null role or text is treated as empty."""
    role, text = (F.coalesce(column, F.lit("")) for column in (role, text))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    size_hex = F.lpad(
        F.hex(F.octet_length(text)), 2 * (_TURN_BYTES - _DIGEST_BYTES), "0"
    )
    return F.unhex(F.concat(F.substring(digest, 1, 2 * _DIGEST_BYTES), size_hex))


def build_turn_sequences(turns: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one ``conv_id, turn_ids`` row per conversation.

    Turns are ordered by ``turn`` (nulls first), with ties broken by role and text (nulls treated as empty). Duplicate
    rows count as separate turns, rows with a null ``conv_id`` are dropped, and other columns are ignored. Each turn
    takes 20 bytes in the output, regardless of its text length.
    """
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    rows = turns.dropna(subset="conv_id").select(
        F.struct("conv_id", "turn").alias("place"), *content_cols
    )
    ties, num_ties = materialize_with_count(
        rows.groupBy("place").count().filter(F.col("count") > 1).select("place")
    )
    hashed = rows.select("place", turn_id().alias("id"))
    if num_ties:
        tied_rows = rows.join(ties, "place", "left_semi").withColumn("id", turn_id())
        hashed = tied_rows.unionByName(
            hashed.join(ties, "place", "left_anti"), allowMissingColumns=True
        )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*hashed.columns)))
    return hashed.groupBy("place.conv_id").agg(sorted_turns["id"].alias("turn_ids"))


def _slice_turns(depth: Column, count: Column | None = None) -> Column:
    """Return the suffix of ``path`` after the first ``depth`` turns, limited to ``count`` turns if given."""
    return F.substring(
        "path",
        depth * _TURN_BYTES + 1,
        F.length("path") if count is None else count * _TURN_BYTES,
    )


def _burst_paths(paths: DataFrame, max_suffixes: int) -> DataFrame:
    """Add a ``heads`` column with the keys of the head nodes along each distinct path, starting at the root."""
    finished, depth, stride = [], 0, _FIRST_STRIDE
    active = paths.withColumn("heads", F.array(F.lit(b"")))

    def hash_prefix(count: Column) -> Column:
        prefix = F.concat(F.element_at("heads", -1), _slice_turns(F.lit(depth), count))
        return F.substring(F.unhex(F.sha2(prefix, 256)), 1, _DIGEST_BYTES)

    while True:
        turn_counts = F.slice(
            F.sequence(F.lit(1), F.lit(stride)),
            1,
            F.greatest(F.col("length") - depth, F.lit(0)),
        )
        lookahead = active.withColumn("ahead", F.transform(turn_counts, hash_prefix))
        # With a plain explode, Spark would compute all keys twice, the first time just to filter out empty arrays.
        containers = lookahead.select("conv_id", F.explode_outer("ahead").alias("key"))
        oversized = (
            containers.groupBy("key").count().filter(F.col("count") > max_suffixes)
        )
        # A container is never larger than its parent, so the oversized containers on a path always come first.
        burst_counts = (
            containers.join(prepare_for_skew_join(oversized), "key", "left_semi")
            .groupBy("conv_id")
            .count()
        )
        heads = F.concat(
            "heads", F.slice("ahead", 1, F.coalesce("count", F.lit(0)).cast("int"))
        )
        updated = lookahead.join(burst_counts, "conv_id", "left").select(
            *paths.columns, heads.alias("heads")
        )
        depth, stride = depth + stride, min(2 * stride, _LONGEST_STRIDE)
        is_active = (F.size("heads") > depth) & (F.col("length") > depth)
        updated, num_active = materialize_with_metrics(updated, F.count_if(is_active))
        if num_active <= max_suffixes:
            return reduce(DataFrame.unionByName, finished, updated)
        finished.append(updated.filter(~is_active))
        active = updated.filter(is_active)


def iter_subtree_nodes(
    depth: int, suffixes: Iterable[tuple[bytes, int, int]]
) -> Iterator[_Node]:
    """Yield the nodes below a head, given its sorted, distinct ``(suffix, smallest conv_id, copy count)`` tuples.

    Only the nodes along the current suffix and their children are held in memory. Direct children of the head are
    yielded without a ``parent_conv_id``.
    """
    stack: list[tuple[bytes, _Node, list[_Node]]] = []

    def unwind_stack(target_size: int) -> Iterator[_Node]:
        while len(stack) > target_size:
            _, node, children = stack.pop()
            node.conv_id = min([node.conv_id, *(child.conv_id for child in children)])
            for child in children:
                child.parent_conv_id = node.conv_id
                node.n_convs += child.n_convs
                node.n_leaves += child.n_leaves
                node.saved_bytes += child.saved_bytes
                yield child
            node.n_children, node.n_leaves = len(children), node.n_leaves or 1
            node.saved_bytes += (node.n_convs - 1) * node.text_bytes
            if stack:
                stack[-1][2].append(node)
            else:
                yield node

    for suffix, conv_id, num_copies in suffixes:
        for level, start in enumerate(range(0, len(suffix), _TURN_BYTES)):
            turn = suffix[start : start + _TURN_BYTES]
            if level < len(stack) and stack[level][0] != turn:
                yield from unwind_stack(level)
            if level == len(stack):
                stack.append(
                    (
                        turn,
                        _Node(
                            conv_id,
                            depth + level + 1,
                            int.from_bytes(turn[_DIGEST_BYTES:], "big"),
                        ),
                        [],
                    )
                )
        stack[-1][1].n_convs, stack[-1][1].end_id = num_copies, conv_id
    yield from unwind_stack(0)


def _swept(placed: DataFrame) -> DataFrame:
    """Build the nodes of all containers. Each container's root node has the key of its head in ``parent``."""
    schema = pa.schema(
        {"parent": pa.binary()} | dict.fromkeys(_NODE_FIELDS, pa.int64())
    )

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        get_fields = attrgetter(*_NODE_FIELDS)
        nodes = (
            (head if node.depth == depth + 1 else None, *get_fields(node))
            for (head, depth), group in groupby(rows, itemgetter(0, 1))
            for node in iter_subtree_nodes(depth, (row[2:] for row in group))
        )
        while chunk := list(islice(nodes, _NODES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema)

    depth = F.size("heads") - 1
    suffixes = placed.filter(F.col("length") > depth).select(
        F.element_at("heads", -1).alias("head"),
        depth,
        _slice_turns(depth).alias("suffix"),
        "conv_id",
        "copies",
    )
    partitioned = suffixes.repartition(
        "head", F.substring("suffix", 1, _TURN_BYTES)
    ).sortWithinPartitions("head", "suffix")
    return partitioned.mapInArrow(
        build_partition_nodes,
        ", ".join(["parent BINARY", *(f"{name} BIGINT" for name in _NODE_FIELDS)]),
    )


def _build_head_nodes(placed: DataFrame, container_roots: DataFrame) -> DataFrame:
    """Build the head nodes, each with its own ``key`` and its ``parent`` key, given the containers' root nodes.

    Each head's or container's contribution to its ancestors' totals is rolled up along the path of its smallest member.
    """
    depth = F.col("depth")
    encoded_size = F.substring(
        "path",
        (depth - 1) * _TURN_BYTES + _DIGEST_BYTES + 1,
        _TURN_BYTES - _DIGEST_BYTES,
    )
    text_bytes = F.when(
        depth > 0, F.conv(F.hex(encoded_size), 16, 10).cast("long")
    ).otherwise(0)
    path_heads = placed.select("*", F.posexplode("heads").alias("depth", "key"))
    parent = F.get("heads", depth - 1).alias("parent")
    heads = path_heads.groupBy(
        "key", parent, depth, text_bytes.alias("text_bytes")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("copies").alias("n_convs"),
        F.min(F.when(F.col("length") == depth, F.col("conv_id"))).alias("end_id"),
        F.bool_and(F.col("length") == depth).cast("long").alias("n_leaves"),
    )
    heads = settle(
        heads.withColumn("saved_bytes", (F.col("n_convs") - 1) * F.col("text_bytes"))
    )

    sum_cols = ["n_leaves", "saved_bytes"]
    contributions = heads.select("conv_id", "depth", *sum_cols).unionByName(
        container_roots.select("conv_id", "depth", *sum_cols)
    )
    path_rows = path_heads.select("conv_id", "depth", "key").unionByName(
        contributions, allowMissingColumns=True
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    rollup_cols = {name: F.sum(name).over(bottom_up_window) for name in sum_cols}
    rollup_cols["n_children"] = F.count("n_leaves").over(
        bottom_up_window.rangeBetween(-1, -1)
    )
    by_head = path_rows.withColumns(rollup_cols).dropna(subset="key").groupBy("key")
    return heads.drop(*sum_cols).join(
        by_head.agg(*(F.sum(name).alias(name) for name in rollup_cols)), "key"
    )


def build_prefix_trie(
    sequences: DataFrame, max_suffixes: int = MAX_CONTAINER_SUFFIXES
) -> PrefixTrie:
    """Build the prefix trie of ``conv_id, turn_ids`` rows, as returned by :func:`build_turn_sequences`.

    The container size limit ``max_suffixes`` does not affect the result. A conversation with null or empty turns
    belongs only to the root. Rows are deduplicated by id, keeping the smallest turn ids, and rows with a null id are
    dropped. Other columns are ignored. Empty input produces no nodes, not even a root.
    """
    path = F.unhex(F.concat_ws("", F.transform("turn_ids", F.hex)))
    valid_sequences = sequences.dropna(subset="conv_id").withColumn(
        "conv_id", F.col("conv_id").cast("long")
    )
    conversations = settle(
        valid_sequences.groupBy("conv_id").agg(F.min(path).alias("path"))
    )
    paths = conversations.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    burst_paths = _burst_paths(
        paths.withColumn("length", (F.length("path") / _TURN_BYTES).cast("int")),
        max_suffixes,
    )

    container_nodes = settle(_swept(burst_paths))
    container_roots = container_nodes.dropna(subset="parent").drop("parent_conv_id")
    heads = settle(_build_head_nodes(burst_paths, container_roots))
    parents = heads.select("key", "conv_id").toDF("parent", "parent_conv_id")
    upper_nodes = (
        heads.drop("key").unionByName(container_roots).join(parents, "parent", "left")
    )
    nodes = (
        container_nodes.filter(F.col("parent").isNull())
        .unionByName(upper_nodes)
        .drop("parent")
    )
    ends = conversations.join(
        burst_paths.select("path", F.col("conv_id").alias("end_id")), "path"
    ).drop("path")
    return PrefixTrie(nodes, ends)
