"""Timestamp-based change capture of relational source tables into keyed raw tables.

Each run reads every table's watermark from the checkpoint table, extracts the source rows
stamped (updated or soft-deleted) strictly after it, upserts them by key with
``extracted_at = run_ts``, and then moves every watermark to ``run_ts`` - also when nothing
was extracted. All tables and the checkpoint become current in one commit, so a failure keeps
the old rows and watermarks and a rerun starts from the stored watermarks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import wall_clock
from .. import schemas
from ..operators import cdc
from ..operators.merge import upsert
from ..operators.reconcile import changed_rows
from ..operators.relational import union_all
from ..operators.snapshot import latest_per_key
from ..sources.tables import land_typed
from ..sources.warehouse import Warehouse
from .user_documents import current_checkpoints

SYNC_LOG = schemas._schema(
    ("run_ts", schemas.TS, True),
    ("source_name", schemas.STR, True),
    ("last_extracted_timestamp", schemas.TS, True),
    ("last_extraction_status", schemas.STR, True),
    ("records_extracted", schemas.LongType(), True),
)


@dataclass(frozen=True)
class CapturedTable:
    """A source table captured by timestamp: checkpoint name, raw table, key and raw schema."""

    source_name: str
    raw_table: str
    key: str
    schema: StructType


PLANS = CapturedTable(cdc.PLANS_SOURCE, "raw_savings_plan", "plan_id", schemas.RAW_SAVINGS_PLAN)
TRANSACTIONS = CapturedTable(cdc.TXNS_SOURCE, "raw_savingstransaction", "txn_id", schemas.RAW_SAVINGSTRANSACTION)


def source_as_of(history: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """The source table at ``as_of``, rebuilt from its row images (latest committed image per key)."""
    return latest_per_key(history, key, "committed_at", as_of).drop("committed_at")


def changed_as_of(history: DataFrame, key: str, as_of: datetime, since: datetime) -> DataFrame:
    """Source rows as of ``as_of`` stamped strictly after ``since``, rebuilt from row images.

    An image that passes the change filter can only be outdated by a later one. So images committed
    before the first that passes are left out at the scan, and a run's work follows its delta rather
    than the whole history.
    """
    if since is None or since <= cdc.EPOCH:
        # A first run takes every stamped key, so looking for the first image would only add work.
        return cdc.extract_changes(source_as_of(history, key, as_of), cdc.EPOCH if since is None else since)
    cut = history.where(F.col("committed_at") <= wall_clock(as_of))
    first = cdc.extract_changes(cut, since).agg(F.min("committed_at").alias("first")).first().first
    recent = cut.where(F.lit(False) if first is None else F.col("committed_at") >= wall_clock(first))
    return cdc.extract_changes(latest_per_key(recent, key), since).drop("committed_at")


def stage_tables(
    warehouse: Warehouse, readers: dict[str, Callable[[datetime, datetime], DataFrame]], tables: list[CapturedTable], run_ts: datetime, checkpoints: DataFrame
) -> tuple[list[tuple], dict[str, str], DataFrame]:
    """Write what one run changes in the raw tables, without committing it.

    Returns one log row per table, the written versions of the raw tables and the log, and the
    checkpoints after the run.
    """
    versions: dict[str, str] = {}
    log_rows = []
    marks = cdc.read_watermarks(checkpoints)
    for table in tables:
        delta = readers[table.source_name](run_ts, marks.get(table.source_name) or cdc.EPOCH).persist()
        try:
            extracted = delta.count()
            if extracted:
                batch = land_typed(delta, table.schema).drop("extracted_at")

                def merge(raw: DataFrame, batch: DataFrame, key: str = table.key) -> DataFrame:
                    # The source's primary key makes batch keys unique, so the merge skips that check.
                    return upsert(raw, batch, key, stamp_col="extracted_at", run_ts=run_ts, check_unique=False)

                versions[table.raw_table] = warehouse.stage_merge(table.raw_table, table.schema, table.key, batch, merge, extracted)
        finally:
            delta.unpersist()
        checkpoints = cdc.record_checkpoint(checkpoints, table.source_name, extracted, run_ts)
        log_rows.append((run_ts, table.source_name, run_ts, "success", int(extracted)))
    log = warehouse.table("sync_log", SYNC_LOG).unionByName(warehouse.spark.createDataFrame(log_rows, SYNC_LOG))
    versions["sync_log"] = warehouse.stage("sync_log", log.coalesce(1))
    return log_rows, versions, checkpoints


def sync_tables(
    warehouse: Warehouse,
    readers: dict[str, Callable[[datetime, datetime], DataFrame]],
    tables: list[CapturedTable],
    run_ts: datetime,
    initial_checkpoints: DataFrame | None = None,
) -> list[tuple]:
    """One scheduled run over ``tables``; returns one checkpoint row per table.

    ``readers[source_name](run_ts, since)`` returns the source rows as of the run stamped after
    the watermark ``since`` - for a JDBC source, ``extract_changes(scan_jdbc(...), since)``,
    whose two comparisons Spark pushes into the source query. Tables that the log shows as
    synced by this run are left alone, so a repeated run changes nothing.
    """
    logged = {}
    if warehouse.has("sync_log"):
        rows = warehouse.table("sync_log", SYNC_LOG).where(F.col("run_ts") == wall_clock(run_ts)).collect()
        logged = {r.source_name: tuple(r) for r in rows}
        tables = [t for t in tables if t.source_name not in logged]
    if not tables:
        return list(logged.values())
    log_rows, versions, checkpoints = stage_tables(warehouse, readers, tables, run_ts, current_checkpoints(warehouse, initial_checkpoints))
    versions["cdc_metadata"] = warehouse.stage("cdc_metadata", checkpoints.coalesce(1))
    warehouse.commit(versions, run_ts)
    return [*logged.values(), *log_rows]


def history_readers(plan_history: DataFrame, txn_history: DataFrame) -> dict[str, Callable[[datetime, datetime], DataFrame]]:
    """Readers of the changed source rows as of a run, rebuilt from the row images."""
    return {
        PLANS.source_name: lambda ts, since: changed_as_of(plan_history, PLANS.key, ts, since),
        TRANSACTIONS.source_name: lambda ts, since: changed_as_of(txn_history, TRANSACTIONS.key, ts, since),
    }


def run_schedule(
    warehouse: Warehouse,
    readers: dict[str, Callable[[datetime, datetime], DataFrame]],
    tables: list[CapturedTable],
    runs,
    initial_checkpoints: DataFrame | None = None,
) -> DataFrame:
    """Run the timestamp sync at each scheduled time in order; returns the checkpoint log."""
    for run_ts in runs:
        sync_tables(warehouse, readers, tables, run_ts, initial_checkpoints)
    return warehouse.table("sync_log", SYNC_LOG)


def missed_changes(raw: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Source rows (with a stamp) that the raw table lacks ('missing') or holds differently ('stale')."""
    stamped = source.where(F.col("updated_at").isNotNull() | F.col("deleted_at").isNotNull())
    stored = raw.select(key, *[F.col(c).alias(f"_raw_{c}") for c in columns if c != key], F.lit(True).alias("_present"))
    joined = stamped.join(stored, key, "left")
    differs = None
    for c in columns:
        if c == key:
            continue
        d = ~F.col(c).eqNullSafe(F.col(f"_raw_{c}"))
        differs = d if differs is None else differs | d
    status = F.when(F.col("_present").isNull(), F.lit("missing")).when(differs, F.lit("stale"))
    return joined.select(key, status.alias("status")).where(F.col("status").isNotNull())


def apply_changes(raw: DataFrame, changes: DataFrame, key: str, repair_ts: datetime) -> DataFrame:
    """The raw table with changed rows replaced, stamped ``repair_ts``, and rows gone from the source removed."""
    touched = changes.select(F.col(key).alias("_key"))
    new = changes.where(~F.col("gone")).drop("gone").withColumn("extracted_at", wall_clock(repair_ts))
    return raw.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(new)


def repaired(raw: DataFrame, source: DataFrame, key: str, repair_ts: datetime) -> DataFrame:
    """The raw table in line with the source as of now: rows that agree in every source column
    keep their extraction time, all others carry ``repair_ts``; rows gone from the source go."""
    return apply_changes(raw, changed_rows(raw, source, key), key, repair_ts)


def repair_tables(warehouse: Warehouse, sources: dict[CapturedTable, DataFrame], repair_ts: datetime) -> None:
    """Repair several raw tables in one commit; the stored watermarks stay as they are.

    Only key groups whose digests differ are compared by row, and only the buckets that hold a
    changed row are written.
    """
    versions = {}
    for table, source in sources.items():
        # Read twice, for the digests and for the rows; both take it from one pass over its history.
        source = land_typed(source, table.schema).drop("extracted_at").persist()
        changes = changed_rows(warehouse.table(table.raw_table, table.schema), source, table.key).persist()
        try:
            merge = lambda raw, batch, key=table.key: apply_changes(raw, batch, key, repair_ts)
            versions[table.raw_table] = warehouse.stage_merge(table.raw_table, table.schema, table.key, changes, merge)
        finally:
            changes.unpersist()
            source.unpersist()
    warehouse.commit({name: version for name, version in versions.items() if version != warehouse.path(name)}, repair_ts)


def run_changes(history: DataFrame, table: CapturedTable, runs, first_watermark: datetime | None) -> DataFrame:
    """Per scheduled run, the rows the timestamp sync extracts, split into inserts (a key no
    earlier run extracted), soft deletes (a known key arriving with a delete stamp) and updates."""
    since, deltas = first_watermark or cdc.EPOCH, []
    for run_ts in runs:
        delta = changed_as_of(history, table.key, run_ts, since)
        deltas.append(delta.select(table.key, "deleted_at", wall_clock(run_ts).alias("run_ts")))
        since = run_ts
    # Each run is extracted once; a key has at most one row per run.
    first = F.min("run_ts").over(Window.partitionBy(table.key))
    flagged = union_all(*deltas).withColumn("_known", F.col(table.key).isNotNull() & (first < F.col("run_ts")))
    counts = flagged.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(~F.col("_known")).alias("inserted"),
        F.count_if(F.col("_known") & F.col("deleted_at").isNull()).alias("updated"),
        F.count_if(F.col("_known") & F.col("deleted_at").isNotNull()).alias("deleted"),
    )
    every_run = history.sparkSession.range(1).select(F.explode(F.array(*map(wall_clock, runs))).alias("run_ts"))
    return every_run.join(counts, "run_ts", "left").na.fill(0).select("run_ts", F.lit(table.source_name).alias("source_name"), *counts.columns[1:])
