"""Components of sets under a Jaccard threshold, grown from candidate pairs that are confirmed on the full sets.

Only components are wanted, so a pair within one is never compared. That is what makes it affordable to settle some sets
exactly, without comparing all pairs of them:

* An element that only one set has cannot be shared, so sets that differ in nothing else stand or fall together.
* With elements ordered by rarity, two similar sets share one among their first few (Xiao, Wang, Lin and Yu, 2008). Each
  such element is a bucket, and its place in two sets bounds their intersection.
* In a pass, some members of a bucket are centres of stars, and then leave it. A bucket is done once its members are in
  one component or none is left that can be a centre.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlebridge.graph.components import connected_components
from titlebridge.llm.arrays import groups, lengths_to_offsets, concat_ranges
from titlebridge.llm.tables import freeing_shuffles, settle
from titlebridge.operators.joins import materialize_with_stats, prepare_for_skew_join
from titlebridge.scratch import materialize_with_metrics
from titlebridge.session import repartition_for_parallelism

# The first pass draws about so many edges for each member of a bucket, and each further pass so many times more.
_EDGES_PER_MEMBER = 8
_NUM_BUCKETS = 2**40

_ELEMENTS_PER_BLOCK = 250_000
_PAIRS_PER_BLOCK = 500_000


def _materialize_with_count(rows: DataFrame, *measures: Column) -> tuple:
    with freeing_shuffles(rows.sparkSession):
        return materialize_with_metrics(rows, F.count("*"), *measures)


def _compute_intersection_sizes(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Some pairs with the sizes of both their ``sets`` and the number of elements that those have in common."""
    sets = sets.sort_by("id")
    lists = sets["elements"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    numbered = lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(sizes)
    elements = numbered.indices.to_numpy()
    centres, members = (
        np.searchsorted(sets["id"].to_numpy(), pairs[end].to_numpy())
        for end in ("src", "dst")
    )
    shared = np.zeros(len(pairs), np.int32)
    in_centre = np.zeros(len(numbered.dictionary), np.int32)
    for centre, own in groups(centres):
        marked = elements[offsets[centre] : offsets[centre + 1]]
        counts = sizes[members[own]]
        in_centre[marked] = 1
        theirs = elements[concat_ranges(offsets[members[own]], counts)]
        shared[own] = np.add.reduceat(
            in_centre[theirs], lengths_to_offsets(counts)[:-1]
        )
        in_centre[marked] = 0
    figures = {"shared": shared, "size": sizes[centres], "other_size": sizes[members]}
    return pa.table({"from": pairs["from"], "to": pairs["to"]} | figures)


@dataclass(frozen=True)
class Linkage:
    """``sets`` of ``id, elements``, and ``labels`` of ``id, component`` for those that are linked so far.

    A component is named by its smallest id.
    """

    sets: DataFrame
    mean_size: float
    similarity: Fraction
    labels: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, similarity: Fraction | float) -> "Linkage":
        """The sets, written out, with no links yet."""
        sets, _, mean_size = _materialize_with_count(sets, F.avg(F.size("elements")))
        labels = sets.select("id", F.col("id").alias("component")).limit(0)
        return cls(
            sets, mean_size, Fraction(similarity).limit_denominator(10**6), labels
        )

    def labelled(
        self, rows: DataFrame, id_column: str = "id", name: str = "component"
    ) -> DataFrame:
        """Add the component of each row's set."""
        labelled = rows.join(self.labels.toDF(id_column, name), id_column, "left")
        return labelled.withColumn(name, F.coalesce(name, id_column))

    def _is_enough(self, shared: Column, size: Column, other_size: Column) -> Column:
        shared = shared.cast("long")
        return (
            shared * self.similarity.denominator
            >= (size + other_size - shared) * self.similarity.numerator
        )

    def _crossing(self, pairs: DataFrame) -> DataFrame:
        ends = self.labelled(
            self.labelled(pairs.select("src", "dst"), "src", "from"), "dst", "to"
        )
        return ends.filter(F.col("from") != F.col("to"))

    def _merged(self, crossing: DataFrame) -> "Linkage":
        edges, any_edges = _materialize_with_count(
            crossing.select("from", "to").toDF("src", "dst").distinct()
        )
        if not any_edges:
            return self
        merged = settle(connected_components(edges))
        names = prepare_for_skew_join(
            merged.groupBy("component").agg(F.min("node").alias("name"))
        )
        renamed = replace(
            self, labels=merged.join(names, "component").select("node", "name")
        )
        earlier = renamed.labelled(
            self.labels.filter(F.col("id") != F.col("component")), "component", "name"
        )
        return replace(
            self,
            labels=settle(
                earlier.select("id", "name")
                .union(renamed.labels)
                .toDF("id", "component")
            ),
        )

    def _block(self, pairs: int, centres: int, members: int) -> Column:
        """Cut pairs into blocks that each need few sets: the cells of a grid over both ends, sparse ones merged."""
        sets_per_side = ceil(_ELEMENTS_PER_BLOCK / self.mean_size)
        rows = ceil(centres / sets_per_side)
        columns = ceil(max(members / sets_per_side, pairs / _PAIRS_PER_BLOCK / rows))
        cell = F.pmod(F.xxhash64("src"), F.lit(rows)) * columns + F.pmod(
            F.xxhash64("dst"), F.lit(columns)
        )
        return cell % ceil(pairs / sets_per_side)

    def with_confirmed(self, pairs: DataFrame) -> "Linkage":
        """Add those pairs of ``src, dst`` whose sets are similar enough. A set travels once per block, not per pair."""
        crossing, *counts = _materialize_with_count(
            self._crossing(pairs), *map(F.approx_count_distinct, ("src", "dst"))
        )
        if not any(counts):
            return self
        crossing = crossing.withColumn("block", self._block(*counts))
        needed = materialize_with_stats(
            crossing.select(
                "block", F.explode(F.array("src", "dst")).alias("id")
            ).distinct()
        )
        blocks = crossing.groupBy("block").cogroup(
            needed.join(self.sets, ["id"]).groupBy("block")
        )
        compared = blocks.applyInArrow(
            _compute_intersection_sizes,
            "from BIGINT, to BIGINT, shared INT, size INT, other_size INT",
        )
        return self._merged(
            compared.filter(
                self._is_enough(*map(F.col, ("shared", "size", "other_size")))
            )
        )

    def _shared_elements(self, ids: DataFrame) -> DataFrame:
        """``id, size, shared``: the elements that another of these sets has too, rarest first, if they are enough."""
        held = repartition_for_parallelism(self.sets.join(ids, "id", "left_semi"), "id")
        held = held.select(
            "id",
            F.size("elements").alias("size"),
            F.explode("elements").alias("element"),
        )
        repeated = prepare_for_skew_join(
            held.groupBy("element").count().filter(F.col("count") > 1)
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "element")))[
            "element"
        ].alias("shared")
        # Size estimates do not see that the sets were exploded, so a broadcast of them must be ruled out.
        listed = (
            held.join(repeated.hint("merge"), "element")
            .groupBy("id", "size")
            .agg(rarest_first)
        )
        return listed.filter(
            self._is_enough(F.size("shared"), F.col("size"), F.size("shared"))
        )

    def _stars(self, members: DataFrame, edges_per_member: float) -> DataFrame:
        """The members of unfinished buckets, marked if they are in the ``largest`` component or a ``centre``."""
        members = settle(self.labelled(members))
        parts = members.groupBy("bucket", "component").agg(
            F.count("*").alias("members"), F.count_if("leads").alias("leaders")
        )
        buckets = parts.groupBy("bucket").agg(
            F.sum("members").cast("double").alias("members"),
            F.sum("leaders").alias("leaders"),
            F.max(F.struct("members", "leaders", "component")).alias("main"),
        )
        size, main = F.col("members"), F.col("main")
        pairs = F.col("leaders") * size - main["leaders"] * main["members"].cast(
            "double"
        )
        typical = F.max_by("id", F.struct(F.col("rest") / F.col("size"), "id")).alias(
            "typical"
        )
        hubs = members.filter("leads").groupBy("bucket").agg(typical)
        lot = (
            F.pmod(F.xxhash64("id", F.lit(edges_per_member)), F.lit(_NUM_BUCKETS))
            / _NUM_BUCKETS
        )
        drawn = lot * pairs < edges_per_member * size
        return members.join(
            prepare_for_skew_join(buckets.filter(pairs > 0).join(hubs, "bucket")),
            "bucket",
        ).select(
            *members.columns,
            (F.col("component") == main["component"]).alias("largest"),
            (F.col("leads") & (drawn | (F.col("id") == F.col("typical")))).alias(
                "centre"
            ),
        )

    def _star_edges(self, stars: DataFrame) -> DataFrame:
        """Each centre with the members of other components that it may be similar to."""
        sides = F.when(F.col("largest"), F.array(F.lit(False))).otherwise(
            F.array(F.lit(False), F.lit(True))
        )
        centres = stars.filter("centre").select(
            "bucket", F.struct("*").alias("hub"), F.explode(sides).alias("largest")
        )
        within_reach = self._is_enough(
            F.least("rest", "hub.rest"), F.col("size"), F.col("hub.size")
        )
        edges = repartition_for_parallelism(stars, "id").join(
            centres, ["bucket", "largest"]
        )
        edges = edges.filter(
            (F.col("component") != F.col("hub.component")) & within_reach
        )
        once = edges.filter(~F.col("centre") | (F.col("hub.id") < F.col("id")))
        return once.select(
            F.col("hub.id").alias("src"), F.col("id").alias("dst")
        ).distinct()

    def completed(self, ids: DataFrame) -> "Linkage":
        """Add links until any two similar sets among those with these ``id``s are in one component."""
        ids, any_ids = _materialize_with_count(ids.distinct())
        if not any_ids:
            return self
        size = F.col("size")
        shared = F.size("shared")
        rest = F.col("rest")
        likeness = F.sha2(
            F.concat_ws(",", size, F.col("shared").cast("array<string>")), 256
        )
        kind = F.when(self._is_enough(shared, size, size), likeness).otherwise(
            F.col("id").cast("string")
        )
        listed = settle(self._shared_elements(ids).withColumn("kind", kind))
        firsts = settle(listed.groupBy("kind").agg(F.min("id").alias("src")))
        linkage = self._merged(
            self._crossing(listed.join(firsts, "kind").withColumnRenamed("id", "dst"))
        )

        standing = listed.join(firsts.select(F.col("src").alias("id")), "id")
        placed = standing.select(
            "id",
            size,
            shared.alias("rest"),
            F.posexplode("shared").alias("place", "bucket"),
        )
        members = placed.withColumn("rest", rest - F.col("place")).filter(
            self._is_enough(rest, size, rest)
        )
        # Of two similar sets, the smaller has enough left from their first shared element on for one of its own size.
        members = members.select(
            "bucket", "id", size, rest, self._is_enough(rest, size, size).alias("leads")
        )
        for passes in count(1):
            stars, any_stars = _materialize_with_count(
                linkage._stars(members, float(_EDGES_PER_MEMBER**passes))
            )
            if not any_stars:
                return linkage
            linkage = linkage.with_confirmed(linkage._star_edges(stars))
            members = stars.filter(~F.col("centre")).select(*members.columns)
