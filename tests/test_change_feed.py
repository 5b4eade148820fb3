"""The feed of fact changes holds exactly what differs between full builds at each run."""

from ledgerloom.plans import change_feed, jobs
from ledgerloom.plans.build import SavingsWarehouse
from ledgerloom.plans.schedule import SYNC_RUNS


def test_feed_is_the_difference_of_full_builds(spark, odd_dir, scratch):
    wh = SavingsWarehouse(spark, odd_dir, f"{scratch}/kept")
    feed = jobs.fact_change_feed(spark, odd_dir, wh).collect()
    before, expected = {}, set()
    for run_ts in SYNC_RUNS:
        after = {r.txn_id: tuple(r)[1:] for r in wh.fact(run_ts).collect()}
        for txn_id in before.keys() | after.keys():
            old, new = before.get(txn_id), after.get(txn_id)
            if old != new:
                expected.add((run_ts, txn_id, "insert" if old is None else "delete" if new is None else "update", *(new or old)))
        before = after
    assert set(map(tuple, feed)) == expected and len(feed) == len(expected)
    assert {r.change for r in feed if r.run_ts > SYNC_RUNS[0]} == {"insert", "update", "delete"}
    stored = wh.warehouse("change_feed")
    assert {r.txn_id: tuple(r)[1:] for r in stored.table("fact", change_feed.FACT).collect()} == before
    versions = dict(stored._load())
    again = jobs.fact_change_feed(spark, odd_dir, SavingsWarehouse(spark, odd_dir, f"{scratch}/kept"))
    assert again.count() == len(feed) and stored._load() == versions
