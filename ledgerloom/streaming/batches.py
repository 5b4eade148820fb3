"""Running file streams to completion with idempotent, resumable batch commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.warehouse import Warehouse

EPOCH_TABLE = "_stream_epochs"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores: allocating disk ahead for each would take more than the state itself.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_change_files(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder``, or of its table ``file_glob``: one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if file_glob:  # as a pattern, since a stream reads a single file by pattern only
        folder = f"{folder}/{file_glob[:-1]}[{file_glob[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def last_epoch(warehouse: Warehouse, stream: str) -> int:
    """Greatest batch id committed for ``stream``; -1 before the first."""
    path = warehouse.path(f"{EPOCH_TABLE}_{stream}")
    if path is None:
        return -1
    return int(path.rsplit("/epoch=", 1)[-1]) if "/epoch=" in path else -1


def commit_batch(warehouse: Warehouse, stream: str, epoch_id: int, versions: dict[str, str]) -> None:
    """Commit a batch's table versions together with its batch id (one catalog append)."""
    marker = f"{warehouse.root}/{EPOCH_TABLE}_{stream}/epoch={epoch_id}"
    warehouse.commit({**versions, f"{EPOCH_TABLE}_{stream}": marker})


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep the state of their keys on the executors' disks, not in memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process every pending input with ``handler`` per batch, save progress, then stop."""
    query = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def idempotent(warehouse: Warehouse, stream: str, apply: Callable[[DataFrame, int], dict[str, str]]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so a batch id at or below the last committed one is skipped."""

    def handler(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id <= last_epoch(warehouse, stream):
            return
        versions = apply(batch, epoch_id)
        commit_batch(warehouse, stream, epoch_id, versions)

    return handler
