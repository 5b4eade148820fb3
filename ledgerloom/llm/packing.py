"""Packing documents into fixed-length training sequences.

Only how many pieces have each length matters for a packing, so the plan is made from counts
by length: at most ``capacity`` numbers however large the corpus. Pieces of more than a third
of the capacity fit at most twice into a sequence and are matched first, each with the largest
partner that fits; all others then go where the least room is left over. Each piece finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.common import partitions, prepare, saved, whole_text

END = np.uint32(1).tobytes()
CACHED_WORDS = 400_000
TOKEN_ID = attrgetter("id")
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,|!?;:]?)")


class WordEncoder:
    """Ids of whole texts under a tokenizer that drops white space and merges within words only.

    Such a tokenizer gives a text the ids of its words one after the other, so words met
    before are looked up, and only new ones are tokenized.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._merges, pieces = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self._spelled = str.maketrans({letter: pieces.pre_tokenize_str(letter)[0][0] for letter in LETTERS})
        self._marks = {mark: self._whole([mark])[0] for mark in ("", *".,|!?;:")}
        self._chunks: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        """The ids of any texts, by all steps of the tokenizer."""
        return [np.array(encoding.ids, np.uint32).tobytes() for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: set[bytes]) -> None:
        """Tokenize new chunks; letters with one mark behind them share the ids of the lower-case word.

        Such a word stays whole, so only the merges are left to do for it.
        """
        words, others = {}, []
        for chunk in chunks:
            plain = PLAIN_WORD.fullmatch(chunk.decode())
            if not plain:
                others.append(chunk)
                continue
            word, mark = plain[1].lower(), plain[2]
            if word not in words:
                words[word] = np.fromiter(map(TOKEN_ID, self._merges.tokenize(word.translate(self._spelled))), np.uint32).tobytes()
            self._chunks[chunk] = words[word] + self._marks[mark]
        for at in range(0, len(others), 1000):  # encodings take far more memory than their ids
            some = others[at : at + 1000]
            self._chunks.update(zip(some, self._whole([chunk.decode() for chunk in some]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self._chunks) > CACHED_WORDS:
            self._chunks.clear()
        split, known = [t.encode().split() for t in texts], self._chunks
        self._learn(set().union(*split).difference(known))
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place counts[length] pieces of each length; as runs (length, rank, times, sequences, first, offset).

    A run puts the pieces of one length from ``rank`` on, ``times`` in a row from ``offset``,
    into each of ``sequences`` sequences numbered from ``first``.
    """
    left = {n: c for n, c in counts.items() if c}
    ranks, runs, open_to, gaps, made = dict.fromkeys(left, 0), [], {}, [], 0

    def keep(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if gap not in open_to:
                open_to[gap] = []
                insort(gaps, gap)
            open_to[gap].append((first, sequences))

    def put(length: int, times: int, sequences: int, first: int, gap: int, more: bool = False) -> None:
        """Into sequences that have ``gap`` left; with ``more``, the caller fills the rest itself."""
        runs.append((length, ranks[length], times, sequences, first, capacity - gap))
        ranks[length] += times * sequences
        left[length] -= times * sequences
        if not more:
            keep(gap - times * length, first, sequences)

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        fits = bisect_right(large, capacity - length)
        if fits == len(large) and left[length] == 1:
            fits -= 1
        partner = large[fits - 1] if fits else 0
        if partner == length:
            n = left[length] // 2
            put(length, 2, n, made, capacity)
        elif partner:
            n = min(left[length], left[partner])
            put(length, 1, n, made, capacity, more=True)
            put(partner, 1, n, made, capacity - length)
        else:
            n = left[length]
            put(length, 1, n, made, capacity)
        made += n
        for size in {length, partner} - {0}:
            if not left[size]:
                large.remove(size)

    for length in sorted((n for n, c in left.items() if c), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, sequences = open_to[gap].pop()
                if not open_to[gap]:
                    del open_to[gap], gaps[at]
            else:
                gap, first, sequences = capacity, made, -(-left[length] // (capacity // length))
                made += sequences
            times = gap // length
            full = min(sequences, left[length] // times)
            if full:
                put(length, times, full, first, gap)
            if full < sequences and left[length]:
                put(length, left[length], 1, first + full, gap)
                full += 1
            keep(gap, first + full, sequences - full)
    return runs


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those over ``capacity`` ids: doc_id, piece, start, length, ids_crc32."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for at, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids += END
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A document
    is its ids and an end token (id 1), so null and empty texts take one token. Only documents
    longer than a sequence are cut. Rows that repeat an identifier are packed like others.
    """
    spark = docs.sparkSession
    cut = saved(cut_documents(docs, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity, id_col, text_col), "pieces")
    dealt = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(partitions(spark))))
    counts = saved(dealt.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("own", F.row_number().over(own) - 1).join(firsts, ["length", "part"]).withColumn("rank", F.col("own") + F.col("first"))
    plan = best_fit({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs, columns = np.array(sorted(plan), np.int64).reshape(-1, 6), cut.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            sequence, turn = np.divmod(rank - run[:, 1], run[:, 2])
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(run[:, 4] + sequence), pa.array(run[:, 5] + turn * length)], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.select(*columns, "rank").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
