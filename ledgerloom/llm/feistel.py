"""Training order on disk: each sequence gets a slot by a keyed permutation and is written there.

The permutation is a Feistel network over the next even power of two that walks on until it is
back in range, so slots need no sort keys in memory, no two sequences share one, and the same
key gives the same order again. Slots are dealt to shards by range. A shard is a file of
records of equal length: reading on from any slot is one seek.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.common import GOLDEN, mixed, prepare, saved, whole_text
from ledgerloom.llm.packing import word_encoder
from ledgerloom.session import new_work_dir

ROUNDS = 4


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index below ``size``; a bijection of range(size) for every key."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) * GOLDEN + np.uint64(key % (1 << 64)))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """Texts one after the other, an end token behind each, cut into sequences: part, number, tokens.

    ``tokens`` are compressed little-endian unsigned 16-bit ids. The last sequence of each part
    of the input is filled up with end tokens.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rest = TaskContext.get().partitionId(), 0, b""
        encoder, end, pack = word_encoder(tokenizer_path), np.uint16(end_id).tobytes(), zstandard.ZstdCompressor().compress

        def rows(sequences: list[bytes]) -> pa.RecordBatch:
            numbers = np.arange(number, number + len(sequences))
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(sequences), part)), pa.array(numbers), pa.array(map(pack, sequences), pa.binary())], ["part", "number", "tokens"])

        for batch in batches:
            ids = b"".join([rest, *(np.frombuffer(i, np.uint32).astype(np.uint16).tobytes() + end for i in encoder.encode(batch.column("text").to_pylist()))])
            full = len(ids) // (2 * length)
            yield rows([ids[i * 2 * length : (i + 1) * 2 * length] for i in range(full)])
            number, rest = number + full, ids[full * 2 * length :]
        if rest:
            yield rows([rest + end * (length - len(rest) // 2)])

    return docs.mapInArrow(cut, "part bigint, number bigint, tokens binary")


def write_training_order(
    docs: DataFrame, key: int = 0, tokenizer_path: str | None = None, length: int = 2048, shard_rows: int = 8192, end_id: int = 49407, folder: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Write all documents as shuffled fixed-length sequences; one row per sequence says where it lies.

    Columns: slot, shard, record, byte_offset, n_tokens, tokens_crc32, folder. Shard i is the file
    part-0000i... in ``folder`` (by default a new one below the session's shared folder) and holds
    slots from i * shard_rows on, each as ``length`` little-endian unsigned 16-bit ids and two
    zero bytes. Null and empty texts are an end token. Spark's own writer commits the files, so
    a lost executor's shards are written again and none is seen half done.
    """
    spark = docs.sparkSession
    prepare(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = saved(token_sequences(docs.select(whole_text(text_col).alias("text")), path, length, end_id), "sequences")
    parts = sequences.groupBy("part").agg(F.count("*").alias("held"))
    firsts = saved(parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("first"), "held"), "sequence-parts")
    total = firsts.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    folder = folder or new_work_dir(spark, "training-order")

    def slotted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(permuted(batch.column("index").to_numpy(), total, key)), batch.column("tokens")], ["slot", "tokens"])

    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(unpack, batch.column("tokens").to_pylist()), pa.binary())], ["tokens"])

    ordered = sequences.join(firsts, "part").select((F.col("first") + F.col("number")).alias("index"), "tokens").mapInArrow(slotted, "slot bigint, tokens binary")
    shard = F.floor(F.col("slot") / shard_rows).cast("int")
    shards = ordered.repartitionById(max(1, -(-total // shard_rows)), shard).sortWithinPartitions("slot")
    shards.select("tokens").mapInArrow(unpacked, "tokens binary").select(F.col("tokens").cast("string")).write.option("lineSep", "\0\0").text(folder)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            crc = [zlib.crc32(unpack(t)) for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(permuted(batch.column("index").to_numpy(), total, key)), pa.array(crc, pa.int64())], ["slot", "crc"])

    rows = sequences.join(firsts, "part").select((F.col("first") + F.col("number")).alias("index"), "tokens").mapInArrow(listed, "slot bigint, crc bigint")
    record = F.col("slot") % shard_rows
    return rows.select("slot", shard.alias("shard"), record.alias("record"), (record * (2 * length + 2)).alias("byte_offset"), F.lit(length).alias("n_tokens"), F.col("crc").alias("tokens_crc32"), F.lit(folder).alias("folder"))


def read_records(shard: bytes | np.ndarray, length: int, first: int = 0) -> np.ndarray:
    """The token ids of a shard's records from ``first`` on, one row each."""
    return np.frombuffer(shard, "<u2").reshape(-1, length + 1)[first:, :length]
