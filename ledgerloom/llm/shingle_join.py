"""Similarity self-join of documents by the Jaccard similarity of their word shingles.

Every document is a set of shingle keys under one global order, most frequent first. A pair can
only reach the threshold if the two share a key among the rarest few of each, so those few give
the candidates. Candidates of one document meet in a prefix tree: sets that begin alike share
their path and the overlap counted along it, and a subtree is left as soon as the keys that
remain cannot bring the overlap to what the lengths require.

Only keys that occur in two documents can overlap. They are found first, over all documents;
documents with too few of them link with nothing and go no further.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import GOLDEN, SPACE, mixed, pieces, prepare, saved, utf8_bytes, whole_text, word_keys
from ledgerloom.llm.components import Groups, connected_components

BLOCK_BYTES = 1 << 20  # hashing a block of text takes about fifty times its size


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle keys of each text in ascending order, and how many each text has.

    Keys are 64-bit hashes of ``words`` consecutive words; shorter texts have one, of all words.
    """
    keys, doc = word_keys(*utf8_bytes(texts), SPACE)
    if not len(keys):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    counts = np.bincount(doc, minlength=len(texts))
    first = np.r_[0, np.cumsum(counts)[:-1]]
    long = np.nonzero(doc[: 1 - words or None] == doc[words - 1 :])[0] if len(doc) >= words else np.zeros(0, np.int64)
    chained = np.zeros(len(long), np.uint64)
    for i in range(words):
        chained = mixed(chained * GOLDEN + keys[long + i] + np.uint64(1))
    short = [(d, int(np.bitwise_xor.reduce(mixed(keys[first[d] : first[d] + counts[d]] + np.arange(1, counts[d] + 1, dtype=np.uint64) * GOLDEN)))) for d in np.nonzero((counts > 0) & (counts < words))[0]]
    doc = np.r_[doc[long], np.array([d for d, _ in short], np.int64)]
    keys = np.r_[chained, np.array([k for _, k in short], np.uint64)]
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1])] if len(doc) else np.zeros(0, bool)
    return keys[new], np.bincount(doc[new], minlength=len(texts))


def least_overlap(a: int, b: int, percent: int) -> int:
    """The fewest common keys with which sets of a and b keys reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def in_common(probe: np.ndarray, sets: list[np.ndarray], sizes: list[int], size: int, percent: int) -> list[int]:
    """Which sets reach the similarity with the probe; all in the same global order.

    ``size`` and ``sizes`` also count keys that no other document has. The sets in
    lexicographic order are the leaves of a prefix tree from left to right, and what two
    neighbours share is their common path: its overlap is counted once and carried over.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
    known, found = np.sort(probe), []
    path, overlap, dead = np.zeros(0, np.uint64), np.zeros(1, np.int64), math.inf
    for i in order:
        keys = sets[i]
        n = min(len(path), len(keys))
        apart = np.nonzero(path[:n] != keys[:n])[0]
        shared = int(apart[0]) if len(apart) else n
        need = least_overlap(size, sizes[i], percent)
        if shared < len(overlap) - 1 or shared < dead:
            dead = math.inf
        path = keys
        if dead <= shared and overlap[dead] + sizes[i] - dead < need:
            overlap = overlap[: shared + 1]
            continue
        overlap = overlap[: min(shared, len(overlap) - 1) + 1]
        while len(overlap) <= len(keys):
            done = len(overlap) - 1
            if overlap[-1] + len(keys) - done < need:
                dead = done
                break
            part = keys[done : done + 256]
            hit = known[np.minimum(np.searchsorted(known, part), len(known) - 1)] == part
            overlap = np.r_[overlap, overlap[-1] + np.cumsum(hit)]
        else:
            if overlap[-1] >= need:
                found.append(i)
    return found


def _packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _cut(buffer: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary value per count, from one buffer."""
    ends = np.r_[0, np.cumsum(counts)] * buffer.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(buffer))]).cast(pa.binary())


def shingle_sizes(docs: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n and a digest of its whole set; at the end of a block also its common keys.

    A key in at least a hundredth of a block's documents, and in two, is listed with its count.
    """

    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BLOCK_BYTES):
            keys, counts = shingle_sets(batch.column("text"), words)
            total = np.r_[np.uint64(0), np.cumsum(mixed(keys), dtype=np.uint64)]
            ends = np.cumsum(counts)
            common, times = np.unique(keys, return_counts=True)
            often = times >= max(2, len(counts) / 100)
            rows = [None] * (len(counts) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array((total[ends] - total[ends - counts]).view(np.int64)), pa.array([*rows, _packed(common[often])], pa.binary()), pa.array([*rows, _packed(times[often])], pa.binary())],
                ["doc_id", "n", "digest", "common", "times"],
            )

    return docs.mapInArrow(sized, "doc_id bigint, n bigint, digest bigint, common binary, times binary")


def frequent_keys(sizes: DataFrame, documents: int) -> np.ndarray:
    """Keys counted in at least a two-hundredth of all documents, and their counts.

    At most 200 times as many keys as an average document has, whatever the number of documents.
    """

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for common, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(common, np.int64)), pa.array(np.frombuffer(times, np.int64))], ["key", "times"])

    counted = sizes.where("common is not null").select("common", "times").mapInArrow(listed, "key bigint, times bigint")
    table = counted.groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= max(2, documents / 200)).toArrow().sort_by("times")
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return np.stack([keys[order], table["times"].to_numpy()[order].astype(np.uint64)])


def repeated_keys(docs: DataFrame, frequent: np.ndarray, buckets: int, words: int, percent: int) -> DataFrame:
    """Documents whose keys mostly occur elsewhere too: doc_id, n, keys, most frequent first, and q.

    The last ``q`` keys are the ones of which a similar document must share one. Keys travel in
    blocks by range; the frequent ones stay at home, so no range grows with one common passage.
    """

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(pieces(batches, "text", BLOCK_BYTES)):
            keys, counts = shingle_sets(batch.column("text"), words)
            doc = np.repeat(np.arange(len(counts)), counts)
            at = np.minimum(np.searchsorted(frequent[0], keys), max(frequent.shape[1] - 1, 0))
            often = frequent[0][at] == keys if frequent.shape[1] else np.zeros(len(keys), bool)
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(np.where(often, np.uint64(buckets), bucket), kind="stable")
            cuts = np.searchsorted(np.where(often, np.uint64(buckets), bucket)[order], np.arange(buckets + 2))
            block = task << 32 | number
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            ids = _packed(batch.column("doc_id").to_numpy())
            held = pa.array([len(p) > 0 for p in parts[:-1]] + [True])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(buckets + 1), pa.int32()),
                    pa.array([block] * (buckets + 1), pa.int64()),
                    pa.array([_packed(doc[p].astype(np.uint16)) for p in parts], pa.binary()),
                    pa.array([_packed(keys[p]) for p in parts], pa.binary()),
                    pa.array([None] * buckets + [_packed(frequent[1][at[parts[-1]]].astype(np.uint32)) if frequent.shape[1] else b""], pa.binary()),
                    pa.array([None] * buckets + [ids], pa.binary()),
                    pa.array([None] * buckets + [_packed(counts)], pa.binary()),
                ],
                ["bucket", "block", "docs", "keys", "times", "ids", "sizes"],
            ).filter(held)  # only ranges that hold keys

    def counted(table: pa.Table) -> pa.Table:
        """How many documents hold each key of a range; keys of one document go."""
        docs, keys = (table[c].to_pylist() for c in ("docs", "keys"))
        each = [len(k) // 8 for k in keys]
        every, owner = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(docs), np.uint16)
        _, which, times = np.unique(every, return_inverse=True, return_counts=True)
        times = times[which].astype(np.uint32)
        ends = np.cumsum(each)
        rows = [(slice(e - n, e), times[e - n : e] > 1) for e, n in zip(ends, each, strict=True)]
        packed = [pa.array([_packed(values[s][k]) for s, k in rows], pa.binary()) for values in (owner, every, times)]
        nothing = pa.array([None] * len(rows), pa.binary())
        return pa.table([table["block"], *packed, nothing, nothing], names=["block", "docs", "keys", "times", "ids", "sizes"])

    def gathered(table: pa.Table) -> pa.Table:
        """The repeated keys of each document of a block in global order."""
        owner, keys, times = (np.frombuffer(b"".join(x for x in table[c].to_pylist() if x), kind) for c, kind in (("docs", np.uint16), ("keys", np.uint64), ("times", np.uint32)))
        ids, sizes = (np.frombuffer(b"".join(x for x in table[c].to_pylist() if x), np.int64) for c in ("ids", "sizes"))
        order = np.lexsort((keys, -times.astype(np.int64), owner))
        counts = np.bincount(owner, minlength=len(ids))
        few = sizes - -(-percent * sizes // 100) + 1
        q = few - (sizes - counts)
        stays = (q > 0) & (sizes > 0)
        keys = keys[order][np.repeat(stays, counts)]
        return pa.table([pa.array(ids[stays]), pa.array(sizes[stays]), _cut(keys, counts[stays]), pa.array(q[stays])], names=["doc_id", "n", "keys", "q"])

    columns = "block bigint, docs binary, keys binary, times binary, ids binary, sizes binary"
    blocks = docs.mapInArrow(sent, f"bucket int, {columns}")
    home = F.when(F.col("bucket") == buckets, F.concat(F.lit("b"), "block")).otherwise(F.col("bucket").cast("string"))

    def routed(table: pa.Table) -> pa.Table:
        return table.select(["block", "docs", "keys", "times", "ids", "sizes"]) if table["ids"][0].is_valid else counted(table)

    shared = blocks.groupBy(home.alias("range")).applyInArrow(routed, columns)
    return shared.groupBy("block").applyInArrow(gathered, "doc_id bigint, n bigint, keys binary, q bigint")


def _links(candidates: DataFrame, sets: DataFrame, percent: int, block_rows: int = 1024) -> DataFrame:
    """Join the sets around each hub, given as (hub, doc_id): pairs (a, b) that connect all similar ones.

    A large group is cut into blocks, and each two blocks meet in one task together with the
    hub. Within a task, sets that links already connect are not compared again.
    """
    blocks = candidates.groupBy("hub").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    met = candidates.join(blocks, "hub").select("hub", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("hub", "doc_id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    hubs = blocks.select("hub", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))
    hubs = hubs.select("hub", F.col("hub").alias("doc_id"), F.lit(-1).alias("own"), "i", F.explode(F.sequence("i", F.col("blocks") - 1)).alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("own")
        ids, sizes, own = (table[c].to_pylist() for c in ("doc_id", "n", "own"))
        sets = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        apart, groups, links = table["i"][0] != table["j"][0], Groups(), []
        for at in range(len(sets)):
            mine = groups.find(at)
            rest = [i for i in range(at + 1, len(sets)) if groups.find(i) != mine and not (apart and own[i] == own[at])]
            for i in in_common(sets[at], [sets[i] for i in rest], [sizes[i] for i in rest], sizes[at], percent) if rest else ():
                groups.join(at, rest[i])
                links.append((ids[at], ids[rest[i]]))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return met.unionByName(hubs).join(sets.select("doc_id", "n", "keys"), "doc_id").groupBy("hub", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def link_similar(docs: DataFrame, percent: int = 75, words: int = 5, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = 1_000_000) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when 100 * common shingles >= percent * shingles of either. A document
    without words links with nothing, not even with another such document. component_id is the
    least doc_id reachable by links. Identifiers are integers; rows without one keep their
    count and have no component. Rows that repeat an identifier are linked by it.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    sizes = saved(shingle_sizes(rows, words), "shingle-sizes")
    documents, keys = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    same = saved(sizes.where("n > 0 and doc_id is not null").groupBy("n", "digest").agg(F.min("doc_id").alias("first")), "same-sets")
    frequent = frequent_keys(sizes, documents)
    held = repeated_keys(rows.where("doc_id is not null"), frequent, max(1, math.ceil(keys / bucket_keys)), words, percent)
    sets = saved(held.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = batch.column("q").to_numpy()
            last = [np.frombuffer(k, np.int64)[-n:] for k, n in zip(batch.column("keys").to_pylist(), q, strict=True)]
            each = pa.array(np.repeat(np.arange(len(q)), [len(x) for x in last]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(last)), *(batch.column(c).take(each) for c in ("doc_id", "n", "alone"))], ["key", "doc_id", "n", "alone"])

    # The share of a document's keys that no other has: least for the text that near copies were made from.
    alone = (1 - F.octet_length("keys") / (8 * F.col("n"))).alias("alone")
    posted = saved(sets.select("doc_id", "n", "keys", "q", alone).mapInArrow(rarest, "key bigint, doc_id bigint, n bigint, alone double"), "postings")
    hubs = posted.groupBy("key").agg(F.min(F.struct("alone", "doc_id", "n")).alias("hub"), F.count("*").alias("held")).where("held > 1")
    # Documents that share one of their rarest keys meet around the hub of that key.
    around = posted.join(hubs.select("key", F.col("hub.doc_id").alias("hub")), "key").where("doc_id <> hub").select("hub", "doc_id").distinct()
    links = _links(saved(around, "candidates"), sets, percent)
    groups = connected_components(links).withColumnRenamed("id", "first")
    named = same.join(groups, "first", "left").select("n", "digest", F.coalesce("component", "first").alias("component"))
    found = sizes.select("doc_id", "n", "digest").join(named, ["n", "digest"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
