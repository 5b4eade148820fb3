"""Scheduled capture of users, plans and transactions in one warehouse, resumed where it stopped.

A run takes all three sources: the user export by content hash, the plan and transaction tables by
timestamp. Their raw tables, the checkpoints and the run log become current in one commit. A run
that stops halfway therefore leaves everything as it was, and the next start does it again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import wall_clock
from ..operators import cdc
from ..sources.warehouse import Warehouse
from .table_sync import PLANS, TRANSACTIONS, stage_tables
from .user_documents import current_checkpoints, stage_user_export

CAPTURE_RUNS = schemas._schema(
    ("run_ts", schemas.TS, True),
    ("source_name", schemas.STR, True),
    ("start_no", schemas.IntegerType(), True),
    ("watermark_before", schemas.TS, True),
    ("records_extracted", schemas.LongType(), True),
)


def capture_run(
    warehouse: Warehouse, user_docs: DataFrame, readers: dict[str, Callable[[datetime, datetime], DataFrame]], run_ts: datetime, start_no: int, initial_checkpoints: DataFrame | None = None
) -> None:
    """One run over all three sources, in one commit."""
    checkpoints = current_checkpoints(warehouse, initial_checkpoints)
    before = cdc.read_watermarks(checkpoints)
    export = user_docs.where(F.col("snapshot_at") == wall_clock(run_ts))
    stats, versions, checkpoints = stage_user_export(warehouse, export, run_ts, checkpoints)
    synced, more, checkpoints = stage_tables(warehouse, readers, [PLANS, TRANSACTIONS], run_ts, checkpoints)
    extracted = {cdc.USERS_SOURCE: stats["fetched"]} if stats["fetched"] else {}
    extracted |= {source: count for _, source, _, _, count in synced}
    rows = [(run_ts, source, start_no, before.get(source) or cdc.EPOCH, count) for source, count in extracted.items()]
    log = warehouse.table("capture_runs", CAPTURE_RUNS).unionByName(warehouse.spark.createDataFrame(rows, CAPTURE_RUNS))
    versions |= more | {"capture_runs": warehouse.stage("capture_runs", log.coalesce(1)), "cdc_metadata": warehouse.stage("cdc_metadata", checkpoints.coalesce(1))}
    warehouse.commit(versions, run_ts)


def capture_due_runs(
    warehouse: Warehouse, user_docs: DataFrame, readers: dict[str, Callable[[datetime, datetime], DataFrame]], due, initial_checkpoints: DataFrame | None = None
) -> DataFrame:
    """Do the due runs that no earlier start completed, in order; returns the log of all runs.

    Starts that had something to do are numbered in the log. A start that finds nothing due writes nothing.
    """
    done = warehouse.table("capture_runs", CAPTURE_RUNS).groupBy("run_ts").agg(F.max("start_no").alias("start_no")).collect()  # a row per run
    start_no = max((r.start_no for r in done), default=0) + 1
    for run_ts in sorted(set(due) - {r.run_ts for r in done}):
        capture_run(warehouse, user_docs, readers, run_ts, start_no, initial_checkpoints)
    return warehouse.table("capture_runs", CAPTURE_RUNS)
