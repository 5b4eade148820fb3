"""Warehouse storage: versioned Parquet tables with an atomic commit point.

Parquet has no MERGE or transactions, so every write of a table goes to a new directory and
a small catalog records which directory is current. A job writes all of its tables first and
then appends one catalog commit naming them; a failure before that commit leaves readers on
the previous state, and a rerun simply writes new directories. Nothing is ever overwritten, and old
versions stay until ``retire``.

Tables that are merged by key lie in buckets of the key's hash. A merge writes only the buckets
that hold a key of its batch, and the new version names the folders of all others where they lie.
Buckets follow the way in which Spark deals out rows by key, so the shuffle that a merge joins by
also serves its write. Within them, each file holds the rows of one shuffle partition, as in a table
that Spark itself has clustered by the key: the next merge joins stored rows where they lie.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from .tables import empty_table

CATALOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("commit_seq", LongType(), False),
        StructField("committed_at", TimestampNTZType(), True),
    ]
)

# Random keys such as UUIDs take half the space that they take with Spark's default.
COMPRESSION = "zstd"


def _in_buckets(version: str | None) -> dict | None:
    """A version made of buckets: their number ``of``, the number of shuffle partitions they were laid
    out for, whether its files are ``clustered`` by these partitions, and per folder its buckets and the
    rows written to each on average."""
    return json.loads(version) if version and version.startswith("{") else None


def bucket_of(key: str, of: int, partitions: int) -> Column:
    """The bucket of a key, such that one of ``partitions`` shuffle partitions by key holds few buckets.

    Neighbouring partitions share a bucket; a second hash splits a partition that holds several.
    """
    place = F.pmod(F.hash(key), F.lit(partitions)) + F.pmod(F.xxhash64(key), F.lit(1 << 20)) / F.lit(1 << 20)
    return F.floor(place * F.lit(of) / F.lit(partitions)).cast("int")


class Warehouse:
    """Tables of one warehouse below ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False, bucket_rows: int = 1_000_000):
        """``fresh`` says the folder is new (nothing to resume), so the catalog is not read.

        Merged tables get a bucket for every ``bucket_rows`` rows.
        """
        self.spark = spark
        self.bucket_rows = bucket_rows
        self._made: set[str] = set()
        self.root = root.rstrip("/")
        self._current: dict[str, str] | None = {} if fresh else None
        self._seq = 0

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    def _exists(self, path: str) -> bool:
        """Whether a path exists, asked of the session's Hadoop file system."""
        files, hadoop_path = self._files(path)
        return files.exists(hadoop_path)

    def _files(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _load(self) -> dict[str, str]:
        if self._current is None:
            self._current = {}
            if not self._exists(self.catalog_path):
                return self._current
            try:
                catalog = self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)
                latest = catalog.groupBy("table_name").agg(F.max(F.struct("commit_seq", "path")).alias("v"))
                for row in latest.select("table_name", "v.commit_seq", "v.path").collect():
                    self._current[row.table_name] = row.path
                    self._seq = max(self._seq, row.commit_seq)
            except Exception as exc:  # no catalog yet: an empty warehouse
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
        return self._current

    def has(self, name: str) -> bool:
        return name in self._load()

    def path(self, name: str) -> str | None:
        return self._load().get(name)

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current version of a table; an empty table of ``schema`` when it was never written."""
        path = self.path(name)
        if path is None:
            if schema is None:
                raise KeyError(f"table {name} has never been written")
            return empty_table(self.spark, schema)
        return self.read(name, path, schema)

    def folders(self, name: str, version: str) -> list[str]:
        """The folders that hold a version's rows."""
        held = _in_buckets(version)
        if held is None:
            return [version]
        return [f"{self.root}/{name}/{folder}/bucket={b}" for folder, part in held["in"].items() for b in part["buckets"]]

    def read(self, name: str, version: str, schema: StructType | None = None) -> DataFrame:
        """The rows of a version that ``path`` or a staging call named."""
        folders = self.folders(name, version)
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    @contextmanager
    def _clustered(self, schema: StructType, key: str, partitions: int, location: str, folders: Iterable[str] = ()) -> Iterator[str]:
        """The name of a table clustered by key over bucket folders, known to Spark's catalog for as long as it is in use.

        Its files belong to the warehouse: they stay when the catalog forgets the table.
        """
        table = f"merge_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        quoted = lambda path: "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}, bucket INT) USING parquet OPTIONS (compression '{COMPRESSION}') "
            f"PARTITIONED BY (bucket) CLUSTERED BY (`{key}`) INTO {partitions} BUCKETS LOCATION {quoted(location)}"
        )
        try:
            parts = [f"PARTITION (bucket={folder.rsplit('=', 1)[1]}) LOCATION {quoted(folder)}" for folder in folders]
            if parts:
                self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts)}")
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def stage_merge(self, name: str, schema: StructType, key: str, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], rows: int | None = None) -> str:
        """Write ``merge(stored rows, batch)`` for the buckets that hold a key of the batch; current at ``commit``.

        ``merge`` may change, add and drop rows with a key of the batch, and must return the others as
        they are. It reads the batch several times, so callers persist one that is costly to compute.
        ``rows`` is the size of a first batch, counted here if not given. A table that has
        outgrown its buckets fourfold is spread over more of them by its next merge.
        """
        version, now = self.path(name), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        held = _in_buckets(version) or {"of": 0, "in": {}}
        total = sum(part["rows"] * len(part["buckets"]) for part in held["in"].values())
        if version is None:
            total = batch.count() if rows is None else rows
        elif not held["of"]:
            total = self.table(name, schema).count()
        of, partitions = held["of"], held.get("partitions")
        every = not of or not partitions or total > 4 * of * self.bucket_rows
        if every:
            of, partitions = max(1, math.ceil(total / self.bucket_rows)), now
        bucket = bucket_of(key, of, partitions)
        if every or of == 1:
            touched, inside = set() if version and batch.isEmpty() else set(range(of)), version
        else:
            touched = {r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()}  # at most one row per bucket
            inside = json.dumps({**held, "in": {folder: {"buckets": sorted(touched.intersection(part["buckets"]))} for folder, part in held["in"].items()}})
        if not touched:
            return version
        if version is not None and of > 1:
            # Once rows of the batch lie by key as the stored ones do, neither is shuffled for the write.
            batch = batch.repartition(now, key)
        folder, written = uuid.uuid4().hex, Observation()
        with ExitStack() as tables:
            if version is None:
                stored = self.table(name, schema).where("false")  # known to be empty before anything runs, so nothing is joined
            elif held.get("clustered"):
                lying = self._clustered(schema, key, held["partitions"], f"{self.root}/{name}", self.folders(name, inside))
                stored = self.spark.table(tables.enter_context(lying)).drop("bucket")
            else:
                stored = self.read(name, inside, schema)
            merged = merge(stored, batch)
            if of > 1:
                # Spark leaves this shuffle out if the merge has already dealt out its rows by key.
                merged = merged.repartition(key)
            merged = merged.select(*[f.name for f in schema.fields], bucket.alias("bucket")).observe(written, F.count(F.lit(1)).alias("rows"))
            if of > 1:
                target = tables.enter_context(self._clustered(schema, key, partitions, f"{self.root}/{name}/{folder}"))
                merged.write.insertInto(target)
            else:
                merged.write.option("compression", COMPRESSION).partitionBy("bucket").parquet(f"{self.root}/{name}/{folder}")
        self._made.add(f"{self.root}/{name}/{folder}")
        filled = sorted(b for b in touched if self._exists(f"{self.root}/{name}/{folder}/bucket={b}"))
        parts = {} if every else {f: {**part, "buckets": sorted(set(part["buckets"]) - touched)} for f, part in held["in"].items()}
        if filled:
            parts[folder] = {"buckets": filled, "rows": math.ceil(written.get["rows"] / len(filled))}
        clustered = of > 1 and (every or held.get("clustered", False))
        return json.dumps({"of": of, "partitions": partitions, "clustered": clustered, "in": {f: part for f, part in parts.items() if part["buckets"]}})

    def retire(self, names: Iterable[str]) -> list[str]:
        """Delete what the named tables no longer need of the folders that this object wrote.

        Returns the folders that older runs wrote and no table needs any more. They are left to
        whoever owns the storage; earlier states of the tables can be read only as long as they exist.
        """
        self._current = None  # another object may have committed since
        self._load()
        names, left = list(names), set()
        needed = {folder for name, version in self._current.items() for folder in self.folders(name, version)}
        past = self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path) if self._exists(self.catalog_path) else None
        if past is not None:
            for row in past.where(F.col("table_name").isin(names)).select("table_name", "path").distinct().toLocalIterator():
                left.update(self.folders(row.table_name, row.path))
        left.update(made for made in self._made if made.rsplit("/", 2)[1] in names and not any(n.startswith(f"{made}/") for n in needed))
        left -= needed
        own = {path for path in left if path in self._made or path.rsplit("/", 1)[0] in self._made}
        for path in own:
            files, hadoop_path = self._files(path)
            files.delete(hadoop_path, True)
        return sorted(path for path in left - own if self._exists(path))

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version of a table; it becomes current only at ``commit``."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._made.add(path)
        return path

    def commit(self, versions: dict[str, str], committed_at: datetime | None = None) -> None:
        """Make staged versions current together, in one catalog append."""
        if not versions:
            return
        current = self._load()
        self._seq += 1
        rows = [(name, path, self._seq, committed_at) for name, path in versions.items()]
        self.spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.catalog_path)
        current.update(versions)

    def replace(self, name: str, df: DataFrame, committed_at: datetime | None = None) -> DataFrame:
        """Replace a table's contents (write, commit) and return the new version."""
        path = self.stage(name, df)
        self.commit({name: path}, committed_at)
        return self.table(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query that is evaluated on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_rows(df: DataFrame, path: str) -> None:
    """Bulk append to a Parquet table."""
    df.write.mode("append").parquet(path)
