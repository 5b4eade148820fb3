"""Merged tables: only buckets that hold a changed key are written, and old versions can go."""

import glob
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators.merge import replace_by_key, upsert
from ledgerloom.plans.incremental import materialize_incremental
from ledgerloom.sources.warehouse import Warehouse, bucket_of

ROW = schemas._schema(("id", schemas.STR, False), ("v", schemas.STR, True))


def _merge(wh, frame, change=lambda stored, batch: upsert(stored, batch, "id")):
    version = wh.stage_merge("t", ROW, "id", frame, change)
    wh.commit({"t": version})
    return {r.id: r.v for r in wh.table("t", ROW).collect()}


def _files(root):
    return {os.path.dirname(f) for f in glob.glob(f"{root}/t/*/*/*.parquet")}


def test_a_change_writes_only_its_bucket(spark, scratch):
    root = scratch.removeprefix("file:")
    wh = Warehouse(spark, scratch, fresh=True, bucket_rows=10)
    rows = {str(i): "old" for i in range(100)}
    assert _merge(wh, spark.createDataFrame(list(rows.items()), ROW)) == rows
    before = _files(root)
    assert len(before) == 10
    first = wh.path("t")
    rows["7"] = "new"
    assert _merge(wh, spark.createDataFrame([("7", "new")], ROW)) == rows
    assert len(_files(root) - before) == 1
    # Another process goes on where this one stopped; a bucket may lose its rows, and an empty batch writes nothing.
    again = Warehouse(spark, scratch, bucket_rows=10)
    assert _merge(again, spark.createDataFrame([], ROW)) == rows and len(_files(root) - before) == 1
    gone = spark.createDataFrame([(k, None) for k in rows], ROW)
    assert _merge(again, gone, lambda stored, batch: replace_by_key(stored, batch, "id").where("v is not null")) == {}
    assert {r.id: r.v for r in again.read("t", first, ROW).collect()} == {**rows, "7": "old"}


def test_a_grown_table_gets_more_buckets(spark, scratch):
    wh = Warehouse(spark, scratch, fresh=True, bucket_rows=10)
    rows = {}
    for n in (5, 60, 61, 62):
        rows |= {str(i): str(n) for i in range(n)}
        assert _merge(wh, spark.createDataFrame([(str(i), str(n)) for i in range(n)], ROW)) == rows
    assert len(wh.folders("t", wh.path("t"))) > 4


def test_retired_versions(spark, scratch):
    older = Warehouse(spark, scratch, fresh=True, bucket_rows=5)
    _merge(older, spark.createDataFrame([(str(i), "secret") for i in range(20)], ROW))
    wh = Warehouse(spark, scratch, bucket_rows=5)
    staged = wh.stage("t", spark.createDataFrame([("0", "never committed")], ROW))
    for value in ("draft", "final"):
        rows = _merge(wh, spark.createDataFrame([(str(i), value) for i in range(20)], ROW))
    left = wh.retire(["t"])
    root = scratch.removeprefix("file:")
    # What this object wrote is gone, what an older one wrote is named.
    assert {os.path.dirname(p) for p in left} == {os.path.dirname(p) for p in older.folders("t", older.path("t"))}
    assert not os.path.exists(staged.removeprefix("file:"))
    assert {r.v for r in spark.read.schema(ROW).parquet(f"{root}/t/*/*").collect()} == {"secret", "final"}
    assert {r.id: r.v for r in wh.table("t", ROW).collect()} == rows and older.retire(["t"]) == []


def test_rows_dealt_out_by_key_lie_in_few_buckets(spark):
    partitions = 6
    rows = spark.range(20_000).select(F.col("id").cast("string")).repartition(partitions, "id")
    for of in (2, 6, 10):
        placed = rows.select(F.spark_partition_id().alias("partition"), bucket_of("id", of, partitions).alias("bucket"))
        counts = {(r.partition, r.bucket): r["count"] for r in placed.groupBy("partition", "bucket").count().collect()}
        assert {bucket for _, bucket in counts} == set(range(of))
        assert len(counts) <= partitions + of  # a merge writes no more files than this
        sizes = [sum(n for (_, b), n in counts.items() if b == bucket) for bucket in range(of)]
        assert max(sizes) < 1.2 * min(sizes)


def test_merge_shuffles_stored_rows_once(spark, scratch):
    wh, plans = Warehouse(spark, scratch, fresh=True, bucket_rows=10), []
    joined = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for value in ("old", "new"):
            rows = spark.createDataFrame([(str(i), value) for i in range(100)], ROW).repartition("id")

            def change(stored, batch):
                merged = replace_by_key(stored, batch, "id")
                plans.append(merged.repartition("id")._jdf.queryExecution().executedPlan().toString())
                return merged

            assert set(_merge(wh, rows, change).values()) == {value}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joined)
    # The first batch is only dealt out by its key; later, stored rows are joined and written where they lie.
    assert "Join" not in plans[0] and plans[0].count("Exchange") == 1
    assert plans[1].count("Exchange") == 2  # keys of the batch, the batch


def test_stored_rows_are_written_where_they_lie(spark, scratch, monkeypatch):
    wh, plans, insert = Warehouse(spark, scratch, fresh=True, bucket_rows=10), [], DataFrameWriter.insertInto

    def planned(writer, table):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", planned)
    joined = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for value in ("old", "new"):
            assert set(_merge(wh, spark.createDataFrame([(str(i), value) for i in range(100)], ROW)).values()) == {value}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joined)
    stored = plans[1].split("Union")[1].split("Exchange")[0]
    assert "merge_" in stored and "Exchange" not in plans[1].split("Union")[0]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("merge_")]  # the catalog keeps nothing


def test_rows_merged_with_any_batch_lie_by_key(spark, scratch):
    wh, plans = Warehouse(spark, scratch, fresh=True, bucket_rows=10), []
    _merge(wh, spark.createDataFrame([(str(i), "old") for i in range(100)], ROW))

    def change(stored, batch):
        merged = replace_by_key(stored, batch, "id")
        plans.append(merged.repartition("id")._jdf.queryExecution().executedPlan().toString())
        return merged

    joined = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = _merge(wh, spark.createDataFrame([(str(i), "new") for i in range(50, 150)], ROW), change)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joined)
    assert rows == {str(i): "old" if i < 50 else "new" for i in range(150)}
    assert "Exchange" not in plans[0].split("Union")[0]  # nothing is shuffled again for the write


def test_incremental_model_computes_new_rows_once(spark, scratch):
    wh, computed = Warehouse(spark, scratch, fresh=True, bucket_rows=10), spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            computed.add(rows.num_rows)
            yield rows

    for value, ids in (("1", range(100)), ("2", range(50, 150))):
        model = spark.createDataFrame([(str(i), value) for i in ids], ROW).coalesce(1).mapInArrow(count, ROW)
        table = materialize_incremental(wh, "t", model, "id", "v", lambda rows, mark: rows.where(F.col("v") > mark))
    assert {r.id: r.v for r in table.collect()} == {str(i): "1" if i < 50 else "2" for i in range(150)}
    assert computed.value == 200
