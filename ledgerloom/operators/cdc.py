"""Change capture: watermarks, change filters, change classification and checkpoints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from .. import schemas
from .merge import insert_if_absent, upsert

EPOCH = datetime(1970, 1, 1)

# Checkpoint names of the three captured sources.
USERS_SOURCE = "mongodb_users"
PLANS_SOURCE = "postgres_savings_plan"
TXNS_SOURCE = "postgres_savingstransaction"
ALL_SOURCES = (USERS_SOURCE, PLANS_SOURCE, TXNS_SOURCE)


def read_watermark(checkpoints: DataFrame, source: str) -> datetime:
    """Last extraction time of a source; the epoch when its row is missing or NULL."""
    row = checkpoints.where(F.col("source_name") == source).agg(F.max("last_extracted_timestamp").alias("w")).first()
    return row.w if row is not None and row.w is not None else EPOCH


def read_watermarks(checkpoints: DataFrame) -> dict:
    """Every source's last extraction time in one small read (one row per source)."""
    rows = checkpoints.groupBy("source_name").agg(F.max("last_extracted_timestamp").alias("w")).collect()
    return {r.source_name: r.w for r in rows}


def extract_changes(df: DataFrame, since, updated_col: str = "updated_at", deleted_col: str = "deleted_at") -> DataFrame:
    """Rows stamped strictly after ``since`` by update or soft delete; NULL stamps never match.

    Soft deletes travel as rows. On a JDBC or Parquet source the two comparisons are pushed
    into the scan.
    """
    ts = wall_clock(since)
    return df.where((F.col(updated_col) > ts) | (F.col(deleted_col) > ts))


def high_water_mark(df: DataFrame, col: str) -> datetime:
    """Global maximum of a timestamp column; the epoch for an empty table."""
    row = df.agg(F.max(col).alias("m")).first()
    return row.m if row is not None and row.m is not None else EPOCH


def checkpoint_row(spark: SparkSession, source: str, watermark, status: str, count: int, run_ts) -> DataFrame:
    return spark.createDataFrame([(source, watermark, status, int(count), run_ts)], schemas.CDC_METADATA)


def record_checkpoint(checkpoints: DataFrame, source: str, count: int, run_ts) -> DataFrame:
    """Store watermark ``run_ts``, status success, the row count and the update time.

    A missing checkpoint row is created.
    """
    row = checkpoint_row(checkpoints.sparkSession, source, run_ts, "success", count, run_ts)
    return upsert(checkpoints, row, "source_name", check_unique=False)


def seed_checkpoints(checkpoints: DataFrame, run_ts, sources=ALL_SOURCES) -> DataFrame:
    """Add a never-run checkpoint at the epoch for each source that has no row (case-sensitive)."""
    spark = checkpoints.sparkSession
    seeds = spark.createDataFrame([(s, EPOCH, "never_run", 0, run_ts) for s in sources], schemas.CDC_METADATA)
    return insert_if_absent(checkpoints, seeds, "source_name")


def classify_changes(snapshot: DataFrame, existing: DataFrame, key: str, hash_col: str = "record_hash") -> DataFrame:
    """Label each snapshot row ``insert`` (key unseen), ``update`` (hash differs or stored hash is
    NULL) or ``unchanged``; adds the stored hash as ``stored_hash``."""
    stored = existing.select(F.col(key), F.col(hash_col).alias("stored_hash"), F.lit(True).alias("_seen"))
    joined = snapshot.join(stored, key, "left")
    change = (
        F.when(F.col("_seen").isNull(), F.lit("insert"))
        .when(F.col("stored_hash").isNull() | (F.col("stored_hash") != F.col(hash_col)), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change", change).drop("_seen")


def change_counts(changes: DataFrame, col: str = "change") -> dict[str, int]:
    """Run statistics: rows per change label (only counts reach the driver)."""
    return {r[col]: r["count"] for r in changes.groupBy(col).count().collect()}
