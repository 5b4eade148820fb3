"""Results must not depend on how tables are stored, where the driver runs, or how Spark partitions."""

import os
import subprocess
import sys
from datetime import datetime

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.documents import parse_object
from ledgerloom.operators.ordering import fill_forward, number_rows, previous_in_order
from ledgerloom.plans import jobs
from ledgerloom.plans.models import raw_at

STREAMS = ("stream_upsert_transactions", "stream_upsert_plans", "stream_hourly_volume", "stream_data_freshness", "stream_user_document_sync", "stream_windowed_volume_with_watermark")


def test_streams_read_folders_of_part_files(spark, small_dir, scratch):
    for table in ("user_docs", "plan_history", "txn_history", "cdc_metadata"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for name in STREAMS:
        one, many = (sorted(map(str, getattr(jobs, name)(spark, d).collect())) for d in (small_dir, scratch))
        if name == "stream_windowed_volume_with_watermark":  # the first image to arrive counts, so the files' order matters
            assert one and many
        else:
            assert one and one == many, name


def test_times_do_not_depend_on_the_drivers_zone(small_dir):
    code = (
        "import sys; from ledgerloom.session import build_session; from ledgerloom.plans import jobs; s = build_session('local[2]', 2); "
        "print('ROWS', jobs.sync_user_documents(s, sys.argv[1]).count(), sorted(map(str, jobs.sync_source_tables(s, sys.argv[1]).collect())))"
    )
    said = []
    for zone in ("UTC", "America/New_York"):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        run = subprocess.run([sys.executable, "-c", code, small_dir], env=os.environ | {"TZ": zone, "PYTHONPATH": root}, cwd=root, capture_output=True, text=True, timeout=300)
        said.append([line for line in run.stdout.splitlines() if "ROWS" in line])
    assert said[0] and said[0] == said[1]


def test_ordering_over_many_slices(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.exchange.reuse": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("k"), F.col("id").alias("t"), F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
        numbered = number_rows(df, ["t"])
        assert numbered.where("position <> t + 1").isEmpty() and numbered.count() == 60_000
        last, value = {}, {}
        rows = sorted(df.select("k", "t", "v").collect(), key=lambda r: r.t)
        expected = {}
        for r in rows:
            value[r.k] = r.v if r.v is not None else value.get(r.k)
            expected[r.t] = (last.get(r.k), value[r.k])
            last[r.k] = r.t
        assert {r.t: r.prev_t for r in previous_in_order(df, ["k"], ["t"], ["t"]).collect()} == {t: e[0] for t, e in expected.items()}
        assert {r.t: r.filled for r in fill_forward(df, ["k"], ["t"], "v", "filled").collect()} == {t: e[1] for t, e in expected.items()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_only_whole_json_objects_parse(spark):
    # Deliberately broken lines, made up for the test.
    good = ['{"Uid":"a"}', ' {"Uid":"a","b":[1]} ', '{"Uid":"a","Uid":"b"}']
    bad = ['{"Uid":"a"} trailing', '{"Uid":"a"}}', '{"Uid":"a"}{"b":1}', '{"Uid":"a"},{"b":1}', '[1]', '{"Uid":', ""]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(b,) for b in good + bad], "body string").select("body", parse_object("body").isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True] * len(good) + [False] * len(bad)


def test_rows_stamped_at_the_epoch_are_staged(spark):
    row = {f.name: None for f in schemas.PLAN_HISTORY} | {"plan_id": "p", "updated_at": datetime(1970, 1, 1), "committed_at": datetime(2025, 1, 1)}
    history = spark.createDataFrame([tuple(row[f.name] for f in schemas.PLAN_HISTORY)], schemas.PLAN_HISTORY)
    assert raw_at(history, "plan_id", datetime(2025, 6, 1)).count() == 1
