"""The transaction fact kept right while users, plans and transactions arrive as streams.

Every batch commits the rows it brings together with the fact rows they touch. A transaction takes
the owner and the user key that are known when it arrives; a plan or a user that arrives later, or
changes, finds the fact rows written before and mends them. So the table ends the same whatever the
order in which the three streams deliver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import event_date
from ..operators.merge import replace_by_key
from ..operators.snapshot import latest_per_key
from ..plans import models
from ..sources.warehouse import Warehouse
from .batches import idempotent, read_change_files, run_available
from .documents import sync_exports

FACT = schemas._schema(
    ("txn_id", schemas.STR, False),
    ("user_id", schemas.STR, True),
    ("user_key", schemas.STR, True),
    ("plan_id", schemas.STR, True),
    ("amount", schemas.MONEY, True),
    ("currency", schemas.STR, True),
    ("side", schemas.STR, True),
    ("rate", schemas.RATE, True),
    ("txn_timestamp", schemas.TS, True),
    ("transaction_date", schemas.DateType(), True),
)
# The newest image seen per transaction, deleted ones included, so that an older one never returns.
SEEN = schemas._schema(("txn_id", schemas.STR, False), ("committed_at", schemas.TS, False))
OWNERS = schemas._schema(("plan_id", schemas.STR, False), ("customer_uid", schemas.STR, True), ("committed_at", schemas.TS, False))


class FactStream:
    """The fact and the tables it is made from, in one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def user_keys(self, raw_users: DataFrame | None = None) -> DataFrame:
        users = self.warehouse.table("raw_users", schemas.RAW_USERS) if raw_users is None else raw_users
        return models.dim_users(models.stg_users(users)).select("user_id", "user_key")

    def fact(self) -> DataFrame:
        return self.warehouse.table("fact", FACT)

    def _newer(self, images: DataFrame, stored: DataFrame, key: str) -> DataFrame:
        """The newest image of each key in a batch, where it is newer than the stored one."""
        last = stored.select(key, F.col("committed_at").alias("_stored_at"))
        return latest_per_key(images, key).join(last, key, "left").where("_stored_at is null or committed_at > _stored_at").drop("_stored_at")

    def _merge(self, name: str, schema, key: str, rows: DataFrame) -> str:
        return self.warehouse.stage_merge(name, schema, key, rows, lambda stored, new: replace_by_key(stored, new, key))

    def _mend(self, rows: DataFrame) -> str:
        """The fact with the given rows in place of those that it holds."""
        rows = rows.select(*schemas.columns(FACT)).persist()
        try:
            return self._merge("fact", FACT, "txn_id", rows)
        finally:
            rows.unpersist()

    def transactions(self, batch: DataFrame, epoch_id: int) -> dict[str, str]:
        """Write arriving and corrected transactions, remove deleted ones."""
        changed = self._newer(batch.select(*schemas.columns(schemas.TXN_HISTORY)), self.warehouse.table("seen", SEEN), "txn_id").persist()
        try:
            owners = self.warehouse.table("owners", OWNERS).select("plan_id", F.col("customer_uid").alias("user_id"))
            keys = self.user_keys()

            def merge(stored: DataFrame, images: DataFrame) -> DataFrame:
                live = images.where("deleted_at is null").join(owners, "plan_id", "left").join(keys, "user_id", "left")
                date = event_date("txn_timestamp").alias("transaction_date")
                rows = live.withColumns({"currency": F.upper("currency"), "side": F.lower("side")}).select(*schemas.columns(FACT)[:-1], date)
                return stored.join(images.select("txn_id"), "txn_id", "left_anti").unionByName(rows)

            return {
                "fact": self.warehouse.stage_merge("fact", FACT, "txn_id", changed, merge),
                "seen": self._merge("seen", SEEN, "txn_id", changed.select("txn_id", "committed_at")),
            }
        finally:
            changed.unpersist()

    def plans(self, batch: DataFrame, epoch_id: int) -> dict[str, str]:
        """Store plan owners, and give the transactions of new or reassigned plans theirs."""
        stored = self.warehouse.table("owners", OWNERS)
        changed = self._newer(batch.select(*schemas.columns(OWNERS)), stored, "plan_id").persist()
        try:
            before = stored.select("plan_id", F.col("customer_uid").alias("_owner"))
            moved = changed.join(before, "plan_id", "left").where(~F.col("customer_uid").eqNullSafe(F.col("_owner")))
            touched = self.fact().drop("user_id", "user_key").join(moved.select("plan_id", F.col("customer_uid").alias("user_id")), "plan_id")
            return {"owners": self._merge("owners", OWNERS, "plan_id", changed), "fact": self._mend(touched.join(self.user_keys(), "user_id", "left"))}
        finally:
            changed.unpersist()

    def new_user_keys(self, versions: dict[str, str]) -> dict[str, str]:
        """The fact with the keys of users that a sync has just added or changed."""
        if "raw_users" not in versions:
            return {}
        now = self.user_keys(self.warehouse.read("raw_users", versions["raw_users"], schemas.RAW_USERS))
        changed = now.join(self.user_keys(), ["user_id", "user_key"], "left_anti")
        return {"fact": self._mend(self.fact().drop("user_key").join(changed, "user_id"))}


def stream_transaction_fact(warehouse: Warehouse, sources: dict[str, tuple[str, str | None]], progress: str, files_per_batch: int | None = None) -> DataFrame:
    """Process all pending files of the given sources in their order, save progress, stop; returns the fact.

    ``sources`` maps ``users``, ``plans`` and ``transactions`` to (folder, file pattern). Exports of
    users arrive complete and in order, the images of plans and transactions in any order.
    """
    stream = FactStream(warehouse)
    handlers = {
        "users": (schemas.USER_DOCS, sync_exports(warehouse, also=stream.new_user_keys)),
        "plans": (schemas.PLAN_HISTORY, stream.plans),
        "transactions": (schemas.TXN_HISTORY, stream.transactions),
    }
    for name, (folder, pattern) in sources.items():
        schema, handler = handlers[name]
        files = read_change_files(warehouse.spark, folder, schema, pattern, files_per_batch)
        run_available(files, idempotent(warehouse, f"fact_{name}", handler), f"{progress}/{name}")
    return stream.fact()
