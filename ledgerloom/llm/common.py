"""Helpers shared by the training-data operators."""

from __future__ import annotations

import functools
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerloom
from ledgerloom.session import new_work_dir

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the session's shared folder and read it back.

    Cuts the lineage with files that every executor can read, so a lost executor costs one
    stage and never the steps before it.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole_text(column: Column | str) -> Column:
    """The text as it is; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession, rows: int = 1000) -> None:
    """Send this package to the executors once a session, and bound a Python worker's batch to so many texts."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(ledgerloom.__file__).parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _SHIPPED.add(context.applicationId)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls as one buffer, and where each text starts and ends."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, at - at[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, min(end, batch.num_rows) - start)
            start = end


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over the whole range (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * MIX
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


WORD_BASE = 0x5851F42D4C957F2D
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@functools.lru_cache(maxsize=2)
def _word_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(WORD_BASE, n), powers(pow(WORD_BASE, -1, 1 << 64), n)


def word_keys(body: np.ndarray, at: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z in lower case, and the text it stands in.

    ``at`` has the ends of the texts in ``body``; ``between`` says of each byte value whether it parts words.
    """
    word = ~between[body]
    before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
    edges = at[(at > 0) & (at < len(body))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.nonzero(word & ~before)[0], np.nonzero(word & ~after)[0] + 1
    up, down = _word_powers(1 << int(len(body)).bit_length())
    total = np.r_[np.uint64(0), np.cumsum(LOWER[body] * up[: len(body)], dtype=np.uint64)]
    return mixed((total[ends] - total[starts]) * down[starts]), np.searchsorted(at, starts, "right") - 1
