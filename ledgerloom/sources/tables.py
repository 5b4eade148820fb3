"""Source scans: Parquet tables, document exports, JDBC tables, and typed landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import wall_clock
from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of a data folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read chosen columns of a warehouse table; the projection reaches the Parquet scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_docs", schemas.USER_DOCS)


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plan_history", schemas.PLAN_HISTORY)


def txn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history", schemas.TXN_HISTORY)


def cdc_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_metadata", schemas.CDC_METADATA)


def scan_documents(spark: SparkSession, path: str, snapshot_at=None) -> DataFrame:
    """Read a JSON-lines export of a document collection as (snapshot_at, body) lines.

    Each line stays text; parsing happens in column expressions so broken lines are kept
    and can be quarantined instead of failing the read.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "body")
    stamp = wall_clock(snapshot_at) if snapshot_at is not None else F.lit(None).cast(schemas.TS)
    return lines.select(stamp.alias("snapshot_at"), "body")


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    predicates: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read every column of a relational source table over JDBC.

    Filters applied to the result (such as the change filter) are pushed into the source
    query. Give either ``predicates`` (one partition each) or a numeric partition column with
    bounds so that large tables are read in parallel.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 8,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def land_typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Coerce rows to a declared schema: cast each field, add missing ones as NULL, drop others."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = F.col(field.name) if field.name in present else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table that does not exist yet starts empty with its declared schema."""
    return spark.createDataFrame([], schema)
