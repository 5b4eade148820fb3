"""Removal of long byte strings that occur more than once in a corpus, over a family of suffix indexes.

A suffix is indexed only where the text itself says so: of the 32-byte strings in each window of
the wanted length, the one with the least hash is the window's anchor. Equal windows choose the
same anchor, so a few suffixes stand for all windows. Each batch of documents becomes a sorted
run of such suffixes, is merge-joined with the runs before it, and runs of equal size merge, so
a suffix is rewritten only as often as the index doubles. Where an anchor occurs again, the
windows around it are compared one by one.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import GOLDEN, mixed, partitions, pieces, powers, prepare, saved, utf8_bytes, whole_text

BASE, GRAM = 0xD1342543DE82EF95, 32


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)


class Hashes:
    """Hashes of any substrings of a buffer, from one pass over it."""

    def __init__(self, body: np.ndarray):
        up, self.down = _powers(1 << int(len(body)).bit_length())
        self.total = np.r_[np.uint64(0), np.cumsum((body.astype(np.uint64) + np.uint64(1)) * up[: len(body)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.r_[values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)].reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(body: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(document, anchor, first window, last window, key, hash of all these windows' bytes) per run of windows with one anchor."""
    if len(body) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    hashes, starts = Hashes(body), np.arange(len(body) - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    place = np.uint64(int(len(body)).bit_length())
    chosen = (_least((grams >> place << place) | starts.astype(np.uint64), window - GRAM + 1) & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(chosen)]
    valid = np.arange(len(chosen)) + window <= at[doc + 1]
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]) | (valid[1:] != valid[:-1])]
    first = np.nonzero(new)[0]
    last = np.r_[first[1:], len(chosen)] - 1
    first, last = first[valid[first]], last[valid[first]]
    anchor = chosen[first]
    shape = (anchor - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return doc[first], anchor, first, last, grams[anchor], mixed(hashes.of(first, last + window) + shape * GOLDEN)


class SuffixIndex:
    """Sorted runs of suffixes, each as large as all batches it came from."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def _run(self, suffixes: DataFrame) -> DataFrame:
        # Ordered by place as well, so that the suffixes of a very common anchor spread over several ranges.
        order = [c for c in ("key", "doc_id", "first") if c in suffixes.columns]
        return saved(suffixes.repartitionByRange(partitions(suffixes.sparkSession), *order).sortWithinPartitions(*order), "suffixes")

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch; returns the keys that it holds twice or shares with an earlier batch."""
        run = self._run(suffixes)
        held = run.groupBy("key").agg(F.count("*").alias("held"))
        found = held.where("held > 1").select("key")
        for _, level in self.levels:
            found = found.union(held.join(level.select("key").distinct(), "key", "left_semi").select("key"))
        found = saved(found.distinct(), "suffix-matches")
        self.levels.append((1, run))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, last), (_, before) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._run(before.union(last))))
        return found

    def suffixes(self) -> DataFrame:
        return functools.reduce(DataFrame.union, (level for _, level in self.levels))


def _suffixes(docs: DataFrame, window: int) -> DataFrame:
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            body, at = utf8_bytes(batch.column("text"))
            doc, anchor, first, last, key, around = anchors(body, at, window)
            start = at[doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc_id").take(pa.array(doc)), pa.array(first - start), pa.array((anchor - first).astype(np.int32)), pa.array((last - first).astype(np.int32))],
                ["key", "around", "doc_id", "first", "before", "more"],
            )

    return docs.mapInArrow(listed, "key bigint, around bigint, doc_id bigint, first bigint, before int, more int")


def _windows(docs: DataFrame, wanted: DataFrame, window: int, block_rows: int) -> DataFrame:
    """Spans (doc_id, start, end) of the windows of ``wanted`` suffixes that another one of the same key has too."""
    sizes = wanted.groupBy("key").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    lists = wanted.join(sizes, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "before", "more", "blocks")).alias("places"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                raw = text.encode()
                rows = [{**p, "doc_id": doc, "bytes": raw[p["first"] : p["first"] + p["more"] + window]} for p in places]
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], schema)

    schema = pa.schema([("key", pa.int64()), ("first", pa.int64()), ("before", pa.int32()), ("blocks", pa.int32()), ("doc_id", pa.int64()), ("bytes", pa.binary())])
    texts = docs.join(lists, "doc_id").mapInArrow(cut, "key bigint, first bigint, before int, blocks int, doc_id bigint, bytes binary")
    # A very common key is cut into blocks, and each two of them meet in one task.
    own = F.pmod(F.xxhash64("doc_id", "first"), F.col("blocks")).cast("int")
    met = texts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = F.pmod(F.xxhash64("key"), F.lit(8 * partitions(docs.sparkSession)))
    met = met.withColumn("range", F.when(F.col("blocks") == 1, spread).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        body, at = utf8_bytes(table["bytes"].combine_chunks())
        key, first, before = (table[c].to_numpy() for c in ("key", "first", "before"))
        count = np.diff(at) - window + 1
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = at[row] + step
        same = mixed(Hashes(body).of(start, start + window) ^ mixed(key.view(np.uint64)[row] + (before[row] - step).astype(np.uint64) * GOLDEN))
        _, which, times = np.unique(same, return_inverse=True, return_counts=True)
        hit = np.nonzero(times[which] > 1)[0]
        new = np.r_[True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)] if len(hit) else np.zeros(0, bool)
        runs = np.nonzero(new)[0]
        begin, end = hit[runs], hit[np.r_[runs[1:], len(hit)] - 1] if len(hit) else hit
        origin = first[row[begin]]
        return pa.table({"doc_id": table["doc_id"].combine_chunks().take(pa.array(row[begin])), "start": origin + step[begin], "end": origin + step[end] + window})

    return met.select("range", "key", "first", "before", "doc_id", "bytes").groupBy("range").applyInArrow(compare, "doc_id bigint, start bigint, end bigint")


def repeated_spans(docs: DataFrame, window: int = 400, batches: int = 3, block_rows: int = 20_000) -> DataFrame:
    """(doc_id, start, end): byte spans whose every byte lies in a ``window``-byte string that also starts elsewhere.

    ``docs`` has doc_id and text without nulls. The spans of a document may overlap.
    """
    index = SuffixIndex()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    listed = saved(_suffixes(docs, window), "suffix-list")
    keys = functools.reduce(DataFrame.union, [index.add(listed.where(part == i)) for i in range(batches)]).distinct()
    # Suffixes whose windows all occur elsewhere are whole repeats; one of each kind still stands for it below.
    # They are counted before any join, so a very common one is a few rows by then.
    kinds = index.suffixes().groupBy("key", "around").agg(F.count("*").alias("held"), F.min(F.struct("doc_id", "first", "before", "more")).alias("one"))
    kinds = saved(kinds.join(keys, "key", "left_semi"), "suffix-kinds")
    whole = index.suffixes().join(kinds.where("held > 1").select("key", "around"), ["key", "around"]).select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("more") + window).alias("end"))
    unlike = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
    wanted = saved(kinds.join(unlike, "key").select("key", "one.*"), "suffix-candidates")
    return whole.union(_windows(docs, wanted, window, block_rows))


def remove_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept (the bytes left of a shortened text, else null).

    Removes each byte covered by a ``window``-byte string that starts anywhere else too, in the
    same document or another; all copies go. Texts are UTF-8 bytes and null counts as empty.
    Identifiers are integers and unique; a row without one only matches nothing and stays whole.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    named = rows.where("doc_id is not null")
    spans = saved(repeated_spans(named, window), "spans").groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw, kept, done, runs, removed = text.encode(), [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if start > done or not runs:
                        kept.append(raw[done:start])
                        runs += 1
                    removed += max(0, end - max(start, done))
                    done = max(done, end)
                kept = b"".join([*kept, raw[done:]])
                out.append((removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True))], ["doc_id", "n_removed", "n_spans", "sha", "kept"])

    short = named.join(spans, "doc_id").mapInArrow(shorten, "doc_id bigint, n_removed bigint, n_spans bigint, sha string, kept binary")
    full = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("full"))
    return full.join(short, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("sha", "full").alias("kept_sha256"), "kept"
    )
