"""Near-duplicate embeddings through a product-quantised inverted index.

Unit vectors go to the list of their nearest coarse centroid; what the centroid leaves over is
coded in subspaces. A query probes every list that can hold a vector within the wanted distance
and reads approximate distances from lookup tables. Both steps use bounds, not guesses: a list
is skipped only if the plane halfway between the centroids is too far away, and an entry only if
its coded distance less its coding error is too large. What is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import prepare, saved
from ledgerloom.llm.components import Groups, connected_components

SUBSPACES, CODES = 8, 256
ROWS = 1024  # vectors compared with all centroids at a time


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    size = (centres**2).sum(1)
    parts = [np.argmin(size - 2 * points[at : at + ROWS] @ centres.T, axis=1) for at in range(0, len(points), ROWS)]
    return np.concatenate(parts or [np.zeros(0, int)])


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return np.unique(centres, axis=0)


class ProductIndex:
    """Coarse centroids and subspace codebooks, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centroids = _means(sample, lists)
        rest = sample - self.centroids[_nearest(sample, self.centroids)]
        self.cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        self.books = [_means(rest[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:], strict=False)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        own = _nearest(vectors, self.centroids)
        rest, codes, error = vectors - self.centroids[own], [], np.zeros(len(vectors))
        for book, a, b in zip(self.books, self.cuts, self.cuts[1:], strict=False):
            code = _nearest(rest[:, a:b], book)
            error += ((rest[:, a:b] - book[code]) ** 2).sum(1)
            codes.append(code.astype(np.uint8))
        return own, np.stack(codes, 1), np.sqrt(error)

    def probes(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for each list that can hold a vector within ``reach``."""
        centres, who, cells = self.centroids, [], []
        size = (centres**2).sum(1)
        for at in range(0, len(vectors), ROWS):
            far = size - 2 * vectors[at : at + ROWS] @ centres.T
            own = far.argmin(1)
            apart = np.sqrt(np.maximum(size + size[own][:, None] - 2 * centres[own] @ centres.T, 0))
            near = np.nonzero(far - far.min(1)[:, None] <= 2 * (reach + 1e-6) * apart + 1e-12)
            who.append(near[0] + at)
            cells.append(near[1])
        return np.concatenate(who), np.concatenate(cells)

    def distances(self, queries: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each query to each coded entry of a list, by table lookup."""
        rest, total = queries - self.centroids[cell], np.zeros((len(queries), len(codes)))
        for i, (book, a, b) in enumerate(zip(self.books, self.cuts, self.cuts[1:], strict=False)):
            part = rest[:, a:b]
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column at length one, padded with zeros to a common width."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out / np.sqrt((out**2).sum(1))[:, None]


def link_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", sample_rows: int = 20_000, list_rows: int = 500, block_rows: int = 4096
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and not null, they have as many components, and
    their cosine is at least ``least_cosine``. Null and zero vectors, and those with null or
    non-finite components or without an identifier, link with nothing. The index is fitted on at most ``sample_rows``
    vectors and holds all; it has a list per ``list_rows`` different vectors of the largest label,
    as only those of one label meet, and at most one per four vectors of the sample.
    Lists and their queries are cut into blocks of about ``block_rows``, and each block of one
    meets each of the other, so no task holds a whole group of near copies.
    """
    spark = vectors.sparkSession
    prepare(spark, 10_000)
    own = F.col(vector_col).cast("array<double>")
    fit = own.isNotNull() & ~F.exists(own, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists(own, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), own.alias("vector"), F.coalesce(fit, F.lit(False)).alias("fit"))
    fitted = rows.where("fit")
    distinct = saved(fitted.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    labels = distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"))
    n, width = labels.agg(F.max("n"), F.max("width")).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    index = ProductIndex(_unit(sample, width), max(1, min(sample_rows // 4, n // list_rows)))
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine))

    def filed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(batch.column("vector"), width)
            cell, codes, error = index.encode(units)
            who, probed = index.probes(units, reach)
            pick = pa.array(np.concatenate([np.arange(len(units)), who]))
            entry = np.arange(len(pick)) < len(units)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pick) for c in ("label", "id", "copies", "vector")),
                    pa.array(np.concatenate([cell, probed]).astype(np.int32)),
                    pa.array(entry),
                    pa.array([c.tobytes() for c in codes], pa.binary()).take(pick),
                    pa.array(error).take(pick),
                ],
                ["label", "id", "copies", "vector", "cell", "entry", "codes", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    filed_rows = distinct.mapInArrow(filed, f"label {kinds['label']}, id {kinds['id']}, copies bigint, vector array<double>, cell int, entry boolean, codes binary, error double")
    filed_rows = saved(filed_rows.withColumn("size", F.size("vector")), "lists")
    key = ["label", "size", "cell"]
    blocks = filed_rows.groupBy(key).agg(*(F.ceil((F.count_if(c) + 1) / block_rows).cast("int").alias(n) for n, c in (("entries", F.col("entry")), ("queries", ~F.col("entry")))))
    mine, others = (F.when(F.col("entry"), F.col(a)).otherwise(F.col(b)) for a, b in (("entries", "queries"), ("queries", "entries")))
    met = (
        filed_rows.join(blocks, key)
        .withColumn("mine", F.pmod(F.xxhash64("id"), mine).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select("*", F.when(F.col("entry"), F.col("mine")).otherwise(F.col("other")).alias("i"), F.when(F.col("entry"), F.col("other")).otherwise(F.col("mine")).alias("j"))
        .drop("mine", "other", "entries", "queries")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        entry, ids, copies = (table[c].to_numpy() for c in ("entry", "id", "copies"))
        units = _unit(table["vector"].combine_chunks(), width)
        codes = np.array([np.frombuffer(c, np.uint8) for c in table["codes"].to_pylist()]).reshape(len(table), -1)[entry]
        error, held, held_ids, held_copies = table["error"].to_numpy()[entry], units[entry], ids[entry], copies[entry]
        asked, groups, links = np.nonzero(~entry)[0], Groups(), []
        for at in range(0, len(asked) if len(held) else 0, 256):
            now = asked[at : at + 256]
            near = index.distances(units[now], table["cell"][0].as_py(), codes) - error <= reach + 1e-6
            some = np.nonzero(near.any(0))[0]
            linked = near[:, some] & (units[now] @ held[some].T >= least_cosine) & (ids[now][:, None] != held_ids[some])
            links.append(np.stack([ids[now], linked @ held_copies[some]], 1)[linked.any(1)])
            for q, e in zip(*np.nonzero(linked), strict=True):
                groups.join(int(ids[now[q]]), int(held_ids[some[e]]))
        counted = np.concatenate(links) if links else np.zeros((0, 2), np.int64)
        joined = np.array([(a, groups.find(a)) for a in groups.parent], np.int64).reshape(-1, 2)
        return pa.table({"a": np.concatenate([counted[:, 0], joined[:, 0]]), "b": pa.array([None] * len(counted) + joined[:, 1].tolist(), pa.int64()), "links": np.concatenate([counted[:, 1], np.zeros(len(joined), np.int64)])})

    found = saved(met.groupBy(*key, "i", "j").applyInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    groups = connected_components(found.where("b is not null"))
    direct = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = distinct.join(direct, "id", "left").join(groups, "id", "left").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    linked = fitted.join(known, ["label", "vector"]).select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where("not fit").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
