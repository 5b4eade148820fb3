"""Exact duplicates found by a stateful stream over content digests.

Documents arrive as files of digests. The stream keeps one state row per digest, without
expiry and on disk (RocksDB): how many documents carried it, and the identifier, length and
source file of the document that stays. Where a digest was hit again, the full texts are
compared byte by byte, so two different texts never count as copies even if digests collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import prepare, saved, whole_text
from ledgerloom.session import new_work_dir

SPACES = b" \t\n\x0b\x0c\r"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores: allocating disk ahead for each would take more than the state itself.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        shas = [hashlib.sha256(t.encode().translate(None, SPACES)).digest() for t in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("locator"), pa.array(shas, pa.binary()), pc.cast(pc.utf8_length(texts), pa.int64())],
            ["doc_id", "locator", "sha", "points"],
        )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bytes: int = 32) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after deleting ASCII white space. Of equal texts, the
    longest original (in code points) stays, then the smallest identifier. Null texts count as
    empty, so all empty texts are copies of one another. A row without an identifier is
    counted like any other; repeated identical rows are copies and share their identifier's
    result. ``key_bytes`` is how much of the SHA-256 digest keys the state.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns, folder = f"doc_id {id_type}, locator string, sha binary, points bigint", new_work_dir(spark, "digests")
    rows.withColumn("locator", F.input_file_name()).mapInArrow(_digests, columns).write.parquet(folder)
    key = F.substring("sha", 1, key_bytes)
    arrived = spark.read.schema(columns).parquet(folder).withColumn("key", key)
    arrivals = spark.readStream.schema(columns).parquet(folder).withColumn("key", key)
    copies = _hit_keys(arrivals)
    exact = _same_bytes(rows, arrived, copies)
    found = arrived.drop("locator").join(copies, "key", "left")
    if exact is None:
        size, keep = F.coalesce("group_size", F.lit(1)), F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    else:
        found = found.join(exact, ["key", "sha"], "left")
        size = F.coalesce("true_size", "group_size", F.lit(1))
        keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.coalesce("true_keep", "keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        size.cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def _hit_keys(arrivals: DataFrame) -> DataFrame:
    """Run a stream of digests to its end and read the keys hit twice from its state: key, keep_id, locator, group_size."""
    spark = arrivals.sparkSession
    checkpoint, before = new_work_dir(spark, "dedup-state"), {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    best = F.min(F.struct((-F.col("points")).alias("points"), "doc_id", "locator"))
    state = arrivals.groupBy("key").agg(best.alias("best"), F.count("*").alias("group_size"))
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        state.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        rows = spark.read.format("statestore").load(checkpoint)
        (key,), (first, size) = (rows.schema[c].dataType.names for c in ("key", "value"))
        held = rows.select(F.col("key")[key].alias("key"), F.col("value")[first].alias("best"), F.col("value")[size].alias("group_size"))
        return saved(held.where("group_size > 1").select("key", F.col("best.doc_id").alias("keep_id"), "best.locator", "group_size"), "copies")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _same_bytes(rows: DataFrame, arrived: DataFrame, copies: DataFrame) -> DataFrame | None:
    """Compare the full texts behind every hit; None when each key has one text.

    Else, for the keys with several texts, the true size and document to keep of each text.
    The least and the greatest text of a key are aggregated before the shuffle, so a key that a
    third of all rows share is compared where its rows are.
    """
    hits = arrived.join(copies.select("key"), "key").select("doc_id", "key", "points", "sha")
    text = F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", "")
    same = rows.join(hits, "doc_id").select("doc_id", "key", "points", "sha", text.alias("bare"))
    several = saved(same.groupBy("key").agg(F.min("bare").alias("a"), F.max("bare").alias("b")).where("a <> b").select("key"), "collisions")
    if several.isEmpty():
        return None
    split = arrived.join(several, "key").groupBy("key", "sha")
    return split.agg(F.count("*").alias("true_size"), F.min(F.struct(-F.col("points"), "doc_id"))["doc_id"].alias("true_keep"))
