"""Near-duplicate embeddings by E8 lattice hashing, with every link verified by its cosine.

1. Vectors that crowd around one centre, so closely that any two must link, become a *bundle*.
   Bundles and single vectors are the *nodes* of the search, so copies are never paired up.
2. Every vector is filed under its lattice cell in each table, and probes that cell and the
   nearest neighbouring ones. Nodes that meet in a cell are candidates.
3. The triangle inequality settles most candidates from their centres and radii. Where it cannot,
   one bundle and then the other is opened, down to the cosine of two vectors.
4. Links are counted from the sizes of the linked nodes, and chained into components.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.functions.numbers import null_to_zero
from tillwatch.llm.cluster import materialize_table, apply_chunked_udf
from tillwatch.llm.columns import EMBEDDING, VEC_ID, seeded_uniform
from tillwatch.llm.components import component_ids
from tillwatch.llm.lattice import SKETCH_BITS, LatticeIndex
from tillwatch.llm.tiles import tiled_join
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.reshape import union_all
from tillwatch.runtime import materialize

# Radians by which a bound must clear the threshold, so that rounding can never decide a link.
_TOLERANCE = 1e-6
_MEMBERS_PER_BLOCK = 2048
_NODES_PER_TILE = 1024
_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors whose cosine, in double precision, is at least `threshold`.

    No link is ever below the threshold. A pair exactly at it is found with a chance of at least
    `recall`, whatever the size of the table, and closer pairs more surely. The index is sized for
    about `cell_size` unrelated vectors per cell, judging their distance by `sample_size` of them;
    every vector is then indexed. A bundle takes at least `crowd` vectors in one fine cell.
    """

    threshold: float = 0.9
    recall: float = 0.98
    probes: int = 8
    cell_size: int = 48
    sample_size: int = 1000
    crowd: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and 1 <= self.probes <= 240
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and probes from 1 to 240"
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """One row per `vec_id`: `n_links`, `component_id` (the smallest id it can reach) and `kept`.

        Vectors that are null, empty or zero, or hold null or non-finite components, link with
        nothing, and neither do vectors of different lengths. Rows that repeat an id count once, with
        their smallest usable vector; rows without an id are left out. Other columns are ignored, and
        an empty table gives no rows.
        """
        given = vectors.select(
            col(VEC_ID).cast("long"),
            col(EMBEDDING).cast("array<double>").alias("vector"),
        )
        usable = when(
            (_norm("vector") > 0) & (_norm("vector") < math.inf), col("vector")
        )
        unique = (
            given.dropna(subset=VEC_ID)
            .groupBy(VEC_ID)
            .agg(F.min(usable).alias("vector"))
        )
        rows = materialize_table(unique.withColumn("norm", _norm("vector")))

        points = rows.filter("norm IS NOT NULL")
        index = self._index(points)
        members, bundles = self._bundled(points, index)
        links = self._verified(self._candidates(members, index), members, bundles)
        result = rows.select(VEC_ID).join(
            _summarize_links(members, links), VEC_ID, "left"
        )
        component = coalesce("component_id", VEC_ID)
        return result.select(
            VEC_ID,
            null_to_zero("n_links").alias("n_links"),
            component.alias("component_id"),
            (component == col(VEC_ID)).alias("kept"),
        )

    @property
    def _angle(self) -> float:
        return math.acos(self.threshold)

    def _index(self, points: DataFrame) -> LatticeIndex:
        count = max(1, points.count())
        draw = seeded_uniform(self.seed, VEC_ID)
        sample = (
            points.filter(draw * count < 2 * self.sample_size)
            .orderBy(draw)
            .limit(self.sample_size)
        )
        units = [
            np.array(vector) / norm
            for vector, norm in sample.select("vector", "norm").collect()
        ]
        distances = [
            np.linalg.norm(a - b) for a, b in zip(units, units[1:]) if len(a) == len(b)
        ]
        near = math.sqrt(2 - 2 * self.threshold)
        far = float(
            np.median(
                [distance for distance in distances if distance > near]
                or [math.sqrt(2)]
            )
        )
        return LatticeIndex.sized(
            near, far, self.recall, self.cell_size / count, self.probes, self.seed
        )

    def _bundled(
        self, points: DataFrame, index: LatticeIndex
    ) -> tuple[DataFrame, DataFrame]:
        """Every vector with its `node` and that one's `size`; and the bundles, named by their first id."""
        fine = replace(index, blocks=2 * index.blocks, tables=1, probes=1)
        filed = materialize_table(
            points.withColumn("cell", _hash_column(points, fine.cells)[0])
        )
        crowds = Lookup.of(
            filed.groupBy("cell").count().filter(col("count") >= self.crowd), ["cell"]
        )
        crowded = join_lookups(filed, crowds, row_id=VEC_ID).filter("count IS NOT NULL")

        parts = crowded.select("cell", "norm", posexplode("vector")).groupBy(
            "cell", "pos"
        )
        means = parts.agg(avg(col("col") / col("norm")).alias("mean"))
        centre = array_sort(collect_list(struct("pos", "mean")))["mean"]
        centres = (
            means.groupBy("cell")
            .agg(centre.alias("centre"))
            .withColumn("centre_norm", _norm("centre"))
        )
        centres = Lookup.of(centres, ["cell"])

        angle = _safe_acos(_cosine("vector", "norm", "centre", "centre_norm"))
        measured = join_lookups(filed, centres, row_id=VEC_ID).select(
            *filed.columns, angle.alias("angle")
        )
        measured = measured.withColumn(
            "cell", when(col("angle") < self._angle / 2 - _TOLERANCE, col("cell"))
        )
        summary = (
            F.min(VEC_ID).alias("node"),
            F.count("*").alias("size"),
            F.max("angle").alias("radius"),
        )
        bundles = Lookup.of(
            measured.filter("cell IS NOT NULL").groupBy("cell").agg(*summary), ["cell"]
        )

        members = join_lookups(measured, bundles, row_id=VEC_ID).selectExpr(
            VEC_ID,
            "vector",
            "norm",
            f"coalesce(node, {VEC_ID}) AS node",
            "coalesce(size, 1) AS size",
        )
        hashed = members.withColumns(
            {
                "cells": _hash_column(points, index.cells),
                "sketch": _hash_column(points, index.sketches),
            }
        )
        return materialize_table(hashed), bundles.table.filter("size > 1").join(
            centres.table, "cell"
        )

    def _candidates(self, members: DataFrame, index: LatticeIndex) -> DataFrame:
        """Pairs of nodes that meet in a cell; a crowded cell is shared among many tasks.

        Two single vectors are dismissed, before either is fetched, if their sketches differ by four
        standard deviations more than those of a pair at the threshold would.
        """

        def entries(cells: Column, side: str) -> DataFrame:
            listed = members.select(
                explode(cells).alias("cell"), "node", "size", "sketch"
            )
            singles = listed.filter("size = 1").selectExpr(
                "cell", "node", "sketch[0] AS low", "sketch[1] AS high"
            )
            bundled = listed.filter("size > 1").select("cell", "node").distinct()
            return union_all([singles, bundled]).toDF(
                "cell", side, f"{side}_low", f"{side}_high"
            )

        share = self._angle / math.pi
        tolerated = SKETCH_BITS * share + 4 * math.sqrt(
            SKETCH_BITS * share * (1 - share)
        )
        differing = expr(
            "coalesce(bit_count(a_low ^ b_low) + bit_count(a_high ^ b_high), 0)"
        )
        filed = entries(F.slice("cells", 1, index.tables), "b")
        met = tiled_join(entries(col("cells"), "a"), filed, "cell", _NODES_PER_TILE)
        close = met.filter((col("a") != col("b")) & (differing <= tolerated))
        return close.select(
            least("a", "b").alias("a_node"), greatest("a", "b").alias("b_node")
        ).distinct()

    def _verified(
        self, candidates: DataFrame, members: DataFrame, bundles: DataFrame
    ) -> DataFrame:
        """Pairs of ends `a` and `b`, where every vector of one links with every vector of the other.

        An end is a whole `node` of some `size`, or, if `member` is set, that one vector of it.
        """
        nobody = lit(None).cast("long")
        one = lit(1).cast("long")
        exact = lit(None).cast("double")
        singles = members.filter("size = 1").select(
            "node", _endpoint_struct(nobody, one, "vector", "norm", exact)
        )
        whole = _endpoint_struct(
            nobody, col("size"), "centre", "centre_norm", col("radius")
        )
        nodes = singles.union(bundles.select("node", whole))
        opened = members.filter("size > 1").select(
            "node",
            pmod(xxhash64(VEC_ID), _blocks(col("size"))).alias("block"),
            _endpoint_struct(col(VEC_ID), one, "vector", "norm", exact),
        )

        pairs = candidates.join(nodes.toDF("a_node", "a"), "a_node").join(
            nodes.toDF("b_node", "b"), "b_node"
        )
        judged = [self._judged(pairs)]
        for side in ("a", "b"):
            unsure = judged[-1].filter("NOT linked")
            if unsure.isEmpty():
                break
            is_bundle = col(side)["radius"].isNotNull()
            block = explode(sequence(lit(0), _blocks(col(side)["size"]) - 1))
            wanted = unsure.filter(is_bundle).select(
                "a", "b", col(side)["node"].alias("node"), block.alias("block")
            )
            replaced = (
                wanted.join(opened, ["node", "block"])
                .withColumn(side, col("end"))
                .select("a", "b")
            )
            judged.append(
                self._judged(replaced.union(unsure.filter(~is_bundle).select("a", "b")))
            )
        return union_all(judged).filter("linked")

    def _judged(self, pairs: DataFrame) -> DataFrame:
        """The stored pairs that are wholly `linked` or still unsure; only the latter keep their vectors."""
        cosine = col("cosine")
        radii = (
            null_to_zero(col("a.radius")) + null_to_zero(col("b.radius")) + _TOLERANCE
        )
        exact = col("a.radius").isNull() & col("b.radius").isNull()
        linked = when(exact, cosine >= self.threshold).otherwise(
            _safe_acos(cosine) + radii <= self._angle
        )
        possible = linked | (~exact & (_safe_acos(cosine) - radii <= self._angle))
        # As a generated column the cosine is computed once, rather than in every condition that uses it.
        once = explode(array(_cosine("a.vector", "a.norm", "b.vector", "b.norm")))
        ends = [
            col(side)
            .withField("vector", when(~linked, col(side)["vector"]))
            .alias(side)
            for side in "ab"
        ]
        kept = pairs.select("a", "b", once.alias("cosine")).filter(possible)
        return materialize(kept.select(*ends, linked.alias("linked")))


def _summarize_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """`vec_id`, `n_links` and `component_id` of the usable vectors."""
    sides = (
        links.selectExpr(f"{own}.node", f"{own}.member", f"{other}.size")
        for own, other in ("ab", "ba")
    )
    gains = (
        union_all(list(sides))
        .groupBy("node", "member")
        .agg(F.sum("size").alias("gain"))
    )
    own = gains.filter("member IS NOT NULL").selectExpr(
        f"member AS {VEC_ID}", "gain AS own_gain"
    )
    shared = gains.groupBy("node").agg(
        F.sum(when(col("member").isNull(), col("gain"))).alias("shared_gain")
    )

    edges = links.selectExpr("a.node AS a", "b.node AS b")
    components = component_ids(shared.selectExpr("node", "node AS first_id"), edges)
    by_node = Lookup.of(shared.join(components, "node"), ["node"])
    tallied = join_lookups(
        members.select(VEC_ID, "node", "size"), by_node, row_id=VEC_ID
    ).join(own, VEC_ID, "left")
    n_links = col("size") - 1 + null_to_zero("shared_gain") + null_to_zero("own_gain")
    return tallied.select(
        VEC_ID,
        n_links.alias("n_links"),
        coalesce("component_id", "node").alias("component_id"),
    )


def _endpoint_struct(
    member: Column, size: Column, vector: str, norm: str, radius: Column
) -> Column:
    fields = {
        "member": member,
        "size": size,
        "vector": col(vector),
        "norm": col(norm),
        "radius": radius,
    }
    return struct("node", *(value.alias(name) for name, value in fields.items())).alias(
        "end"
    )


def _blocks(size: Column) -> Column:
    """Into how many blocks a bundle is split when it is opened, so that no task gets all of it."""
    return ceil(size / _MEMBERS_PER_BLOCK)


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda total, x: total + x
    )


def _norm(vector: str) -> Column:
    return sqrt(_dot(vector, vector))


def _cosine(left: str, left_norm: str, right: str, right_norm: str) -> Column:
    return try_divide(_dot(left, right), col(left_norm) * col(right_norm))


def _safe_acos(cosine: Column) -> Column:
    """The angle of a cosine that rounding may have pushed beyond 1; a null cosine is the widest angle."""
    return acos(least(greatest(cosine, lit(-1.0)), lit(1.0)))


def _hash_column(
    rows: DataFrame, hashes_of: Callable[[np.ndarray], np.ndarray]
) -> Column:
    return apply_chunked_udf(
        rows.sparkSession,
        functools.partial(_hash_lists, hashes_of),
        "array<long>",
        col("vector"),
    )


def _hash_lists(
    hashes_of: Callable[[np.ndarray], np.ndarray], vectors: pa.ListArray
) -> pa.ListArray:
    """The hashes of each vector's direction, computed for vectors of one length at a time."""
    lengths = pc.list_value_length(vectors).to_numpy()
    done = []
    hashes = []
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        for rows in np.array_split(alike, math.ceil(len(alike) / _VECTOR_BATCH_SIZE)):
            matrix = vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)
            hashes.append(
                hashes_of(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
            )
            done.append(rows)
    ordered = np.concatenate(hashes)[np.argsort(np.concatenate(done))]
    return pa.ListArray.from_arrays(
        np.arange(len(ordered) + 1) * ordered.shape[1], ordered.ravel()
    )
