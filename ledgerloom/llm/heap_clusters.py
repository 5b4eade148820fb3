"""Exact k-means that looks only at vectors whose nearest centroid can have changed.

A vector's gap is how much nearer its own centroid is than the next one. Centroids that move eat
into it: a vector stays where it is until its cluster's accumulated drift reaches the gap it had,
offset by the drift at that time. So each cluster is a heap of such expiry marks, and a round
pops the ones that the drift has passed and compares those vectors with all centroids again.

The heaps are tables in order of the mark. Popped vectors go into a new one with their new marks;
their old rows lie below the drift for good, so no row is ever changed. A round reads the rows
between the last drift and the present one, which Parquet finds by its column statistics.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import prepare, saved

WIDEST = 2.0**20
SLACK = 1e-9


def whole_numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """floor(256 * x) of every component, one row per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(256.0 * flat).astype(np.int64).reshape(-1, dimensions)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every centroid."""
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53:  # whole numbers of this size are exact as doubles
        a, b = points.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2.0 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)


def _nearest(frame: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Assign (id, vector, cluster) anew; ``before`` is the old cluster, ``expires`` the drift up to which the new one holds."""

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = squared_distances(whole_numbers(batch.column("vector"), centroids.shape[1]), centroids)
            cluster = apart.argmin(1)  # of equally near centroids the first
            rows = np.arange(len(cluster))
            near = np.sqrt(apart[rows, cluster].astype(np.float64))
            apart[rows, cluster] = np.iinfo(np.int64).max
            second = np.sqrt(apart.min(1).astype(np.float64)) if len(centroids) > 1 else np.full(len(cluster), np.inf)
            # The slack keeps rounding on the side of looking again.
            expires = second * (1 - SLACK) - near * (1 + SLACK) - SLACK + drift[cluster]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), batch.column("cluster"), pa.array(cluster, pa.int32()), pa.array(expires)], ["id", "vector", "before", "cluster", "expires"])

    vector = frame.schema["vector"].dataType.simpleString()
    return frame.select("id", "vector", "cluster").mapInArrow(assigned, f"id bigint, vector {vector}, before int, cluster int, expires double").sortWithinPartitions("expires")


def _moved(frame: DataFrame, k: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """What the vectors that changed their cluster add to each cluster's count and component sums."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = np.c_[whole_numbers(batch.column("vector"), dimensions), np.ones(batch.num_rows, np.int64)]
                before, now = (batch.column(c).to_numpy() for c in ("before", "cluster"))
                np.add.at(total, now, points)
                np.subtract.at(total, before[before >= 0], points[before >= 0])
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    parts = frame.where("before <> cluster").select("vector", "before", "cluster").mapInArrow(summed, "cluster bigint, place bigint, total bigint")
    out = np.zeros((k, dimensions + 1), object)
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():  # at most k * (dimensions + 1) rows
        out[row.cluster, row.place] = int(row.total)
    return out[:, dimensions], out[:, :dimensions]


def _drift(moves: np.ndarray) -> np.ndarray:
    """How much the gap of each cluster's vectors can have shrunk: its own move and the longest other one."""
    if len(moves) < 2:
        return moves
    longest = int(moves.argmax())
    others = np.full(len(moves), moves[longest])
    others[longest] = np.delete(moves, longest).max()
    return (moves + others) * (1 + SLACK)


def _beyond(drift: np.ndarray) -> Column:
    return F.col("expires") > F.element_at(F.array(*[F.lit(float(d)) for d in drift]), F.col("cluster") + 1)


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has so many components, all finite and of a size whose distances fit a long."""
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < WIDEST / dimensions**0.5))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, salt: str = "2:", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors count as whole numbers, floor(256 * x) of each component. The first centroids are the k
    vectors with the least sha256 of ``salt`` and identifier (equal ones by the vector, those
    without an identifier last), or all vectors if there are fewer. Every round assigns all vectors and
    moves each centroid to the floored mean of its own; then they are assigned once more.
    Distances are squared. Vectors that are null, of another length or hold a null, a non-finite or a
    huge component (2**17 at 64 dimensions) are left out. Repeated rows count each.
    """
    spark = vectors.sparkSession
    prepare(spark, 4000)
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable("vector", dimensions))
    first = kept.orderBy(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.floor(256.0 * np.array([r.vector for r in first], np.float64)).astype(np.int64)
    counts, sums, drift = np.zeros(len(first), object), np.zeros(centroids.shape, object), np.zeros(len(first))
    heaps = [saved(_nearest(kept.withColumn("cluster", F.lit(-1)), centroids, drift), "clusters")]
    for _ in range(rounds):
        more, added = _moved(heaps[-1], *centroids.shape)
        counts, sums = counts + more, sums + added
        means = np.array([s // n if n else c for s, n, c in zip(sums, counts, centroids, strict=True)], np.int64)
        moves = np.sqrt(((means - centroids) ** 2).sum(1).astype(np.float64))
        centroids, passed, drift = means, drift, drift + _drift(moves)
        # Rows below the last drift were popped before, except in the newest table, which was written at that drift.
        present = [h.where(_beyond(passed)) for h in heaps[:-1]] + heaps[-1:]
        popped = [h.where((F.col("expires") <= float(drift.max())) & ~_beyond(drift)) for h in present]
        heaps.append(saved(_nearest(reduce(DataFrame.union, popped), centroids, drift), "clusters"))
    latest = reduce(DataFrame.union, [h.where(_beyond(drift)) for h in heaps[:-1]] + heaps[-1:])

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = centroids[batch.column("cluster").to_numpy()]
                apart = ((whole_numbers(batch.column("vector"), own.shape[1]) - own) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array(apart)], ["vec_id", "cluster", "distance"])

    result = saved(latest.select("id", "vector", "cluster").mapInArrow(measured, "vec_id bigint, cluster int, distance bigint"), "clustered")
    inertia = {r.cluster: r.total for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # at most k rows
    rows = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, total in inertia.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
