"""Hand-worked cases of typed profiles and of month-end holdings. All documents and names are made up."""

import datetime as dt
import json

from ledgerloom.plans.accounts import monthly_holdings_by_region
from ledgerloom.plans.user_documents import parse_lines
from ledgerloom.plans.user_profiles import user_profiles

DAY = dt.datetime(2025, 7, 1)


def _profiles(spark, *bodies):
    lines = spark.createDataFrame([(DAY + dt.timedelta(days=i), body) for i, body in enumerate(bodies)], "snapshot_at timestamp_ntz, body string")
    return {r.uid: r for r in user_profiles(parse_lines(lines)).collect()}


def test_values_of_another_type_are_named(spark):
    fits = '{"Uid": "fits", "channel": " web ", "referrals": -3, "kyc": {"level": 2, "verified": false}, "tags": ["b", "a", "b"], "createdAt": {"$date": "2025-06-09T23:33:43.559Z"}, "notes": null}'
    odd = '{"Uid": "odd", "channel": 5, "tier": ["x"], "referrals": 3.0, "kyc": {"level": "2", "verified": true}, "tags": ["a", 1], "createdAt": {"$date": "2025-02-30T00:00:00Z"}, "Tier": "x", "age": 1}'
    flat = '{"Uid": "flat", "referrals": 9223372036854775808, "kyc": "done", "tags": ["a", null], "createdAt": "2025-06-09T23:33:43Z"}'
    whole = '{"Uid": "whole", "referrals": 9223372036854775807, "kyc": {}, "tags": [], "createdAt": {"$date": "2025-06-09T23:33:43Z"}, "notes": ""}'
    rows = _profiles(spark, fits, odd, flat, whole)
    assert tuple(rows["fits"]) == ("fits", dt.datetime(2025, 6, 9, 23, 33, 43, 559000), " web ", None, -3, 2, False, ["b", "a", "b"], None, [], [])
    assert tuple(rows["odd"]) == ("odd", None, None, None, None, None, True, None, None, ["channel", "createdAt", "kyc", "referrals", "tags", "tier"], ["Tier", "age"])
    assert tuple(rows["flat"]) == ("flat", None, None, None, None, None, None, None, None, ["createdAt", "kyc", "referrals", "tags"], [])
    assert tuple(rows["whole"]) == ("whole", dt.datetime(2025, 6, 9, 23, 33, 43), None, None, 2**63 - 1, None, None, [], "", [], [])


def test_the_newest_document_counts(spark):
    first, second = (json.dumps({"Uid": "u", "tier": tier}) for tier in ("gold", "basic"))
    assert _profiles(spark, first, second)["u"].tier == "basic"


def test_closed_months_keep_their_owner_and_region(spark):
    month = lambda m: dt.date(2025, m, 1)
    statements = spark.createDataFrame(
        [("p", month(1), 10.0), ("p", month(2), 20.0), ("p", month(3), 30.0), ("q", month(2), None), ("lost", month(2), 5.0), ("r", month(2), 1.0)],
        "plan_id string, month date, closing_ngn double",
    )
    at = lambda m, d, h=0: dt.datetime(2025, m, d, h)
    plans = spark.createDataFrame(
        # The change at the very close of February still counts for February; the one an hour later doesn't.
        [("p", at(2, 5), "ann"), ("p", at(2, 6), "bob"), ("p", at(3, 1), "cat"), ("p", at(3, 1, 1), "bob"), ("q", at(1, 1), "cat"), ("r", at(1, 1), None)],
        "plan_id string, committed_at timestamp_ntz, customer_uid string",
    )
    homes = spark.createDataFrame(
        [("ann", at(6, 1), None, "oyo"), ("bob", at(1, 1), at(4, 1), "Edo"), ("bob", at(4, 1), None, " kano "), ("cat", at(1, 1), None, " lagos")],
        "uid string, valid_from timestamp_ntz, valid_to timestamp_ntz, state string",
    )
    rows = {(r.month.month, r.region): (r.accounts, r.owners, r.holdings_ngn) for r in monthly_holdings_by_region(statements, plans, homes).collect()}
    assert rows == {(1, "OYO"): (1, 1, 10.0), (2, "LAGOS"): (2, 1, 20.0), (3, "KANO"): (1, 1, 30.0), (2, None): (2, 0, 6.0)}
