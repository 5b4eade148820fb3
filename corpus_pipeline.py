"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. All but
the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import saved
from ledgerloom.llm.cotraining import score_documents
from ledgerloom.llm.exact_copies import exact_copies
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.secrets import redact_secrets
from ledgerloom.llm.shingle_join import link_similar


def _with_rows(docs: DataFrame) -> DataFrame:
    """The documents with ``row``, which no two share: doc_id, or a number above all of them where it is null or repeated.

    Only the rows that get a new number are written, so that they keep it.
    """
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared")), "shared-ids")
    if repeated.isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    shared, same = F.broadcast(repeated), F.col("doc_id").eqNullSafe(F.col("shared"))
    above = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)) + 1).first()[0]
    renamed = saved(docs.join(shared, same, "left_semi").withColumn("row", F.monotonically_increasing_id() + F.lit(above)), "renamed-rows")
    return docs.join(shared, same, "left_anti").withColumn("row", F.col("doc_id")).unionByName(renamed)


BROADCAST_IDS = 1_000_000  # some 25 MB


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """All but the rejected rows. Texts are shuffled only if too many are rejected to broadcast their numbers."""
    rejected = saved(rejected.select(F.col("doc_id").alias("row")), "rejected")
    if rejected.count() <= BROADCAST_IDS:
        rejected = F.broadcast(rejected)
    return rows.join(rejected, "row", "left_anti").drop("row")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels, rows = spark.read.parquet(f"{data_dir}/labels.parquet"), _with_rows(docs)
    return _without(rows, score_documents(rows, labels, id_col="row").where("not kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    rows = _with_rows(docs)
    return _without(rows, exact_copies(rows, id_col="row").where("not kept"))


def keep_one_alike(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates: the one with the least identifier, if any has one of its own."""
    rows = _with_rows(docs)
    return _without(rows, link_similar(rows, id_col="row").where("doc_id <> component_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("exact duplicates", keep_one_copy), ("near duplicates", keep_one_alike), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
