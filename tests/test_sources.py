"""Source scans and warehouse storage."""

import datetime as dt
import os

from ledgerloom import schemas
from ledgerloom.plans.user_documents import parse_user_documents
from ledgerloom.sources.tables import land_typed, scan_documents
from ledgerloom.sources.warehouse import Warehouse


def test_json_lines_export_is_read_line_by_line(spark, scratch):
    # A made-up export with one cut-off line.
    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export.jsonl"), "w") as f:
        f.write('{"Uid": "u1", "firstName": "Ada"}\n{"Uid": "u2", "first\n')
    lines = scan_documents(spark, folder, dt.datetime(2025, 7, 1))
    rows = parse_user_documents(lines).collect()
    assert [(r.uid, r.is_object, r.first_name) for r in rows] == [("u1", True, "Ada"), (None, False, None)]
    assert {r.snapshot_at for r in rows} == {dt.datetime(2025, 7, 1)}


def test_land_typed_casts_adds_and_drops(spark):
    df = spark.createDataFrame([("p1", "12.5", "extra")], "plan_id string, amount string, junk string")
    landed = land_typed(df, schemas.RAW_SAVINGS_PLAN)
    assert landed.columns == [f.name for f in schemas.RAW_SAVINGS_PLAN.fields]
    row = landed.first()
    assert str(row.amount) == "12.50" and row.status is None


def test_warehouse_versions_and_empty_tables(spark, scratch):
    wh = Warehouse(spark, scratch, fresh=True)
    assert wh.table("raw_users", schemas.RAW_USERS).count() == 0
    first = wh.replace("t", spark.createDataFrame([(1,)], "x int"))
    staged = wh.stage("t", spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in wh.table("t").collect()] == [1]  # staged, not yet committed
    wh.commit({"t": staged})
    assert [r.x for r in Warehouse(spark, scratch).table("t").collect()] == [2]
    assert [r.x for r in first.collect()] == [1]  # old versions stay readable
