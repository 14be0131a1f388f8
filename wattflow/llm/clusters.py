"""Centroid clustering in whole numbers, with distances ruled out by Ptolemy's inequality.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives
    |x c| * |p q|  >=  | |x p| * |c q|  -  |x q| * |c p| |.
Distances between vectors and pivots never change, so they are computed once
and stored.  In each round a few products per centroid then show which
centroids cannot be nearest; only the others are measured, exactly.  The bounds
are lowered by more than the rounding error of their arithmetic, so a centroid
that is nearest, or tied, is never ruled out.

Vectors with another number of components, or with a null or non-finite one,
are left out.  Components are scaled and rounded down to whole numbers and kept
within LARGEST, beyond which squared distances would not fit in 64 bits.  Equal
vectors get equal clusters; equally near centroids go by the smaller number.
Fewer vectors than centroids make as many centroids as there are vectors; no
vectors give an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattflow.sources.storage import write_table

CENTROIDS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3
LARGEST = 1 << 27
#: Far above the relative error of the few roundings behind a bound (about 1e-15).
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, point) of the usable vectors, components as whole numbers."""
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)))
    number = lambda x: F.greatest(F.least(F.floor(value(x) * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return vectors.where((F.size("embedding") == components) & finite).select("vec_id", F.transform("embedding", number).alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points whose ids have the smallest hashes, in that order; repeated ids go by their components."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = points.orderBy(draw.asc_nulls_last(), "point").limit(count).select("point").collect()
    return np.array([row.point for row in chosen], np.int64)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to its centre (or to the only one)."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Centroids:
    """The current centroids and their distances to the pivots, which are taken in pairs."""

    points: np.ndarray
    pivots: np.ndarray

    def __post_init__(self) -> None:
        self.to_pivots = pivot_distances(self.points, self.pivots)
        self.pairs = [(p, p + 1, float(np.sqrt(squared_distances(self.pivots[p : p + 1], self.pivots[p + 1])[0]))) for p in range(0, len(self.pivots) - 1, 2)]

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """A value that the squared distance of each vector to each centroid does not fall below."""
        bounds = np.zeros((len(to_pivots), len(self.points)))
        for p, q, apart in self.pairs:
            if apart > 0:
                one, other = np.outer(to_pivots[:, p], self.to_pivots[:, q]), np.outer(to_pivots[:, q], self.to_pivots[:, p])
                np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
        return bounds * bounds * (1 - SLACK)

    def nearest(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each point and the squared distance to it."""
        bounds = self.lower_bounds(to_pivots)
        nearest = bounds.argmin(1)
        distance = squared_distances(points, self.points[nearest])
        guess = nearest.copy()
        for number, centre in enumerate(self.points):
            at = np.flatnonzero((bounds[:, number] <= distance) & (guess != number))
            measured = squared_distances(points[at], centre)
            better = (measured < distance[at]) | ((measured == distance[at]) & (number < nearest[at]))
            nearest[at[better]], distance[at[better]] = number, measured[better]
        return nearest, distance


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each point to each pivot."""
    return np.stack([np.sqrt(squared_distances(points, pivot)) for pivot in pivots], 1)


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _with_pivots(pivots: np.ndarray) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = pivot_distances(_matrix(batch.column("point"), np.int64), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], [*batch.schema.names, "to_pivots"])

    return add


def _assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if len(batch):
            points = _matrix(batch.column("point"), np.int64)
            yield batch, points, *centroids.nearest(points, _matrix(batch.column("to_pivots"), float))


def _moved(table: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the mean of their vectors, rounded down; those without vectors stay."""
    count, components = centroids.points.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, components), np.int64), np.zeros(count, np.int64)
        for _, points, nearest, _ in _assigned(batches, centroids):
            members += np.bincount(nearest, minlength=count)
            for number in range(count):
                sums[number] += points[nearest == number].sum(0)
        cluster, component = np.indices(sums.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "component": component.ravel(), "total": sums.ravel(), "members": np.repeat(members, components)})

    summed = table.mapInArrow(totals, "cluster bigint, component bigint, total bigint, members bigint").groupBy("cluster", "component")
    moved = centroids.points.copy()
    for row in summed.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")).where("members > 0").collect():
        moved[row.cluster, row.component] = int(row.total) // row.members
    return Centroids(moved, centroids.pivots)


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the centroids.

    Only sums per centroid and component come to the driver.
    """
    spark = vectors.sparkSession
    points = write_table(whole_vectors(vectors, components), spark, "whole-vectors")
    start = first_centroids(points, count, seed)
    if not len(start):
        return points.selectExpr("vec_id", "0 as cluster", "0L as distance"), start
    schema = f"vec_id {points.schema['vec_id'].dataType.simpleString()}"
    table = write_table(points.mapInArrow(_with_pivots(start), f"{schema}, point array<int>, to_pivots array<double>"), spark, "pivot-distances")
    centroids = Centroids(start, start)
    for _ in range(rounds):
        centroids = _moved(table, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return write_table(table.mapInArrow(label, f"{schema}, cluster int, distance bigint"), spark, "vector-clusters"), centroids.points


def cluster_report(vectors: DataFrame) -> DataFrame:
    """One row per usable vector: cluster, squared distance, the sums over its cluster and over all, and its centroid's digest."""
    labelled, centroids = cluster_vectors(vectors)
    sums = {row.cluster: row.inertia for row in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return labelled.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([sums.get(number, 0) for number in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
