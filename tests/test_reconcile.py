"""Differences found by digests of key groups equal those of a full comparison. All rows are made up."""

import random

from ledgerloom.operators.reconcile import changed_rows, differing_groups

SCHEMA = "id string, a int, b int"


def test_changed_rows_equal_a_full_comparison(spark):
    pick = random.Random(3)
    old = {f"k{i}": (i % 7, None if i % 5 == 0 else i) for i in range(500)}
    new = {k: v for k, v in old.items() if pick.random() > 0.02} | {f"n{i}": (i, i) for i in range(5)}
    for k in pick.sample(sorted(new), 8):
        new[k] = (None, new[k][1])
    new["k8"] = (None, 1)
    old["k8"] = (1, None)  # the same value in another column
    frames = [spark.createDataFrame([(k, *v) for k, v in table.items()], SCHEMA) for table in (old, new)]
    expected = {(k, *v, False) for k, v in new.items() if old.get(k) != v} | {(k, *v, True) for k, v in old.items() if k not in new}
    found = changed_rows(*frames, "id", groups=64)
    assert {tuple(r) for r in found.collect()} == expected
    assert len(differing_groups(*frames, "id", ["id", "a", "b"], groups=64)) < 64


def test_missing_keys_and_empty_tables(spark):
    some, none = spark.createDataFrame([(None, 1, 1), ("x", 1, None)], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert changed_rows(some, some, "id").collect() == [] and changed_rows(none, none, "id").collect() == []
    assert {(r.id, r.gone) for r in changed_rows(none, some, "id").collect()} == {(None, False), ("x", False)}
    assert {(r.id, r.gone) for r in changed_rows(some, none, "id").collect()} == {(None, True), ("x", True)}
