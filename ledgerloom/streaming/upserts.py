"""Keyed raw tables kept current from a stream of row images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ..operators.snapshot import latest_per_key
from ..sources.warehouse import Warehouse
from .batches import idempotent, read_change_files, run_available


def merge_latest(target: DataFrame, batch: DataFrame, key: str, order_col: str = "committed_at") -> DataFrame:
    """Per key the image with the greatest ``order_col`` among the stored row and the batch.

    Arrival order does not matter: an image committed earlier never replaces a newer one, and
    merging the same batch twice gives the same table.
    """
    return latest_per_key(target.unionByName(batch.select(*target.columns)), key, order_col)


def stream_upsert(
    warehouse: Warehouse,
    source_folder: str,
    schema: StructType,
    key: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    order_col: str = "committed_at",
) -> DataFrame:
    """Merge every pending change file into ``table`` by key, save progress, stop; returns the table."""
    spark = warehouse.spark

    def apply(batch: DataFrame, epoch_id: int) -> dict[str, str]:
        return {table: warehouse.stage_merge(table, schema, key, batch, lambda stored, images: merge_latest(stored, images, key, order_col))}

    stream = read_change_files(spark, source_folder, schema, file_glob, files_per_batch)
    run_available(stream, idempotent(warehouse, table, apply), checkpoint)
    return warehouse.table(table, schema)

