"""Column functions: title case, keys, calendar names, JSON types and content digests."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.dates import day_name, month_name, seconds_between
from ledgerloom.functions.documents import json_type, parse_object, record_hash
from ledgerloom.functions.keys import key_prefix, surrogate_key
from ledgerloom.functions.text import clean_text, title_case


def test_title_case_breaks_words_at_non_letters(spark):
    rows = [("  o'neil ",), ("MARY-jane",), ("",), (None,), ("\tada",), ("josé émile",), ("x2y 3rd",)]
    out = spark.createDataFrame(rows, "s string").select(title_case("s").alias("t")).collect()
    assert [r.t for r in out] == ["O'Neil", "Mary-Jane", "", None, "\tAda", "José ÉMile", "X2y 3rd"]


def test_clean_text_trims_spaces_only(spark):
    out = spark.createDataFrame([(" \tLagos   ",)], "s string").select(
        clean_text("s", "upper").alias("u"), clean_text("s", "lower").alias("l")
    ).first()
    assert out.u == "\tLAGOS  " and out.l == "\tlagos  "


def test_surrogate_key_formats_and_propagates_null(spark):
    df = spark.createDataFrame(
        [("user_000001", dt.datetime(2024, 3, 5, 14, 7, 9, 900000)), ("u", None), (None, dt.datetime(2024, 1, 1))],
        "id string, ts timestamp_ntz",
    )
    keys = [r.k for r in df.select(surrogate_key("id", "ts").alias("k")).collect()]
    assert keys == ["user_000001_20240305140709", None, None]
    prefix = df.select(key_prefix(F.lit("user_000001_20240305140709")).alias("p")).first().p
    assert prefix == "user_000001"


def test_calendar_names(spark):
    row = spark.createDataFrame([(dt.date(2020, 1, 6),)], "d date").select(day_name("d").alias("n"), month_name("d").alias("m")).first()
    assert row.n == "Monday   " and row.m == "Jan"


def test_seconds_between_rounds_down(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1, 0, 1, 999999))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b").alias("s")).first().s == 3601


def test_json_types(spark):
    body = '{"s": "x", "n": -1, "b": false, "z": null, "o": {"a": 1}, "a": [1]}'
    df = spark.createDataFrame([(body,)], "body string").select(parse_object("body").alias("doc"))
    types = df.selectExpr("explode(doc) as (k, v)").select("k", json_type("v").alias("t")).collect()
    assert dict((r.k, r.t) for r in types) == {"s": "string", "n": "number", "b": "boolean", "z": "null", "o": "object", "a": "array"}


def _digest(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_object("body").alias("doc"))
    return [r.h for r in df.select(record_hash("doc").alias("h")).collect()]


def test_record_hash_of_flat_document_is_the_sorted_dump_digest(spark):
    h = _digest(spark, ['{"Uid": "user_000001", "firstName": "Ada", "lastName": "Obi", "occupation": "Trader", "state": "Lagos"}'])
    assert h == ["5f5f638d8dddc62929a38d6e84176f2b"]


def test_record_hash_laws(spark):
    a, b, c, d, e, f, g = _digest(
        spark,
        [
            '{"_id": {"$oid": "1"}, "Uid": "u", "kyc": {"level": 1, "verified": true}, "tags": ["a", "b"]}',
            '{"tags": ["a", "b"], "kyc": {"verified": true, "level": 1}, "Uid": "u", "_id": {"$oid": "2"}}',
            '{"Uid": "u", "kyc": {"level": 1, "verified": true}, "tags": ["b", "a"]}',
            '{"Uid": "u", "state": null}',
            '{"Uid": "u"}',
            '{"Uid": "u", "state": "Lagos"}',
            '{"Uid": "u", "state": "lagos"}',
        ],
    )
    assert a == b  # key order at any depth and _id do not matter
    assert a != c  # list order matters
    assert d != e  # null differs from missing
    assert f != g  # case matters
    assert all(len(x) == 32 for x in (a, c, d, e, f, g))
