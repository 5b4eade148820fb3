"""Building the savings warehouse from its sources.

``SavingsWarehouse`` wires the sources of one data folder to the syncs and models and keeps
what it has built, so a report that needs the fact and the user dimension builds each once.
Tables are written below a folder of the shared storage (``spark.checkpoint.dir``), which also
cuts the lineage between stages: a fresh folder, or one that the caller names and opens again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from .. import schemas
from ..session import apply_settings, new_work_dir
from ..sources import tables as src
from ..sources.warehouse import Warehouse, materialize_view
from . import models
from .schedule import LAST_RUN, SYNC_RUNS, runs_up_to
from .table_sync import PLANS, TRANSACTIONS, history_readers, run_schedule
from .user_documents import sync_user_export, synced_exports


def _stamp(ts: datetime) -> str:
    return ts.strftime("%Y%m%d%H%M%S")


class SavingsWarehouse:
    """Sources of one data folder and the warehouse built from them.

    With a ``root`` used before, models stay as they were built there and syncs resume after
    their last committed run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, runs=SYNC_RUNS):
        apply_settings(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._fresh = root is None
        self.root = root or new_work_dir(spark, "savings")
        self.runs = tuple(runs)
        self._built: dict = {}
        self._user_warehouse: Warehouse | None = None
        self._user_runs_done: list[datetime] = []
        self._raw_users_after: dict[datetime, str | None] = {}

    # --- sources -------------------------------------------------------------------------
    @property
    def user_docs(self) -> DataFrame:
        return src.user_docs(self.spark, self.data_dir)

    @property
    def plan_history(self) -> DataFrame:
        return src.plan_history(self.spark, self.data_dir)

    @property
    def txn_history(self) -> DataFrame:
        return src.txn_history(self.spark, self.data_dir)

    @property
    def cdc_metadata(self) -> DataFrame:
        return src.cdc_metadata(self.spark, self.data_dir)

    def warehouse(self, name: str) -> Warehouse:
        key = ("warehouse", name)
        if key not in self._built:
            self._built[key] = Warehouse(self.spark, f"{self.root}/{name}", fresh=self._fresh)
        return self._built[key]

    # --- user documents -----------------------------------------------------------------
    @property
    def user_sync(self) -> Warehouse:
        return self.warehouse("user_sync")

    def raw_users(self, as_of: datetime = LAST_RUN) -> DataFrame:
        """The raw user table after the scheduled user syncs up to ``as_of``."""
        wanted = runs_up_to(as_of, self.runs)
        wh = self.user_sync
        if not self._user_runs_done:
            self._raw_users_after = synced_exports(wh)
            self._user_runs_done = list(self._raw_users_after)
        for run_ts in wanted:
            if run_ts in self._user_runs_done:
                continue
            export = self.user_docs.where(F.col("snapshot_at") == wall_clock(run_ts))
            sync_user_export(wh, export, run_ts, self.cdc_metadata)
            self._user_runs_done.append(run_ts)
            self._raw_users_after[run_ts] = wh.path("raw_users")
        path = self._raw_users_after.get(wanted[-1]) if wanted else None
        if path is None:
            return src.empty_table(self.spark, schemas.RAW_USERS)
        return wh.read("raw_users", path, schemas.RAW_USERS)

    # --- relational sources ----------------------------------------------------------------
    def raw_plans_at(self, as_of: datetime = LAST_RUN) -> DataFrame:
        return models.raw_at(self.plan_history, "plan_id", as_of)

    def raw_txns_at(self, as_of: datetime = LAST_RUN) -> DataFrame:
        return models.raw_at(self.txn_history, "txn_id", as_of)

    def plan_source(self, as_of: datetime = LAST_RUN) -> DataFrame:
        from .table_sync import source_as_of

        return source_as_of(self.plan_history, "plan_id", as_of)

    def txn_source(self, as_of: datetime = LAST_RUN) -> DataFrame:
        from .table_sync import source_as_of

        return source_as_of(self.txn_history, "txn_id", as_of)

    def table_sync(self) -> Warehouse:
        """The raw plan and transaction tables after the scheduled timestamp syncs."""
        key = ("table_sync",)
        if key not in self._built:
            wh = self.warehouse("table_sync")
            done = set()
            if wh.has("sync_log"):
                from .table_sync import SYNC_LOG

                # Resume after the last run the log records (a handful of rows).
                done = {r.run_ts for r in wh.table("sync_log", SYNC_LOG).select("run_ts").distinct().collect()}
            pending = [r for r in self.runs if not done or r > max(done)]
            run_schedule(wh, history_readers(self.plan_history, self.txn_history), [PLANS, TRANSACTIONS], pending, self.cdc_metadata)
            self._built[key] = wh
        return self._built[key]

    # --- models --------------------------------------------------------------------------
    def models_at(self, as_of: datetime) -> Warehouse:
        return self.warehouse(f"models_{_stamp(as_of)}")

    def replayed_users(self, as_of: datetime = LAST_RUN) -> DataFrame:
        """The raw user table after the scheduled syncs up to ``as_of``, replayed in one pass
        from the export history and written once (equal to running each sync in order)."""
        from .user_documents import replay_user_exports

        key = ("replayed_users", as_of)
        if key not in self._built and self.models_at(as_of).has("raw_users"):
            self._built[key] = self.models_at(as_of).table("raw_users", schemas.RAW_USERS)
        if key not in self._built:
            wanted = runs_up_to(as_of, self.runs)
            raw = replay_user_exports(self.winners(), wanted)
            self._built[key] = self.models_at(as_of).replace("raw_users", raw, as_of)
        return self._built[key]

    def stg_users(self, as_of: datetime = LAST_RUN, view: bool = True) -> DataFrame:
        stg = models.stg_users(self.replayed_users(as_of))
        return materialize_view(stg, "stg_users") if view else stg

    def _model(self, name: str, schema, as_of: datetime, build: Callable[[], DataFrame]) -> DataFrame:
        """A model's table as of a run, built and written when first asked for."""
        wh = self.models_at(as_of)
        if not wh.has(name):
            wh.replace(name, build(), as_of)
        return wh.table(name, schema)

    def dim_users(self, as_of: datetime = LAST_RUN) -> DataFrame:
        return self._model("dim_users", schemas.DIM_USERS, as_of, lambda: models.dim_users(self.stg_users(as_of, view=False)))

    def stg_savings_plan(self, as_of: datetime = LAST_RUN) -> DataFrame:
        return materialize_view(models.stg_savings_plan(self.raw_plans_at(as_of)), "stg_savings_plan")

    def stg_savings_transactions(self, as_of: datetime = LAST_RUN) -> DataFrame:
        return self._model(
            "stg_savings_transactions",
            schemas.STG_SAVINGS_TRANSACTIONS,
            as_of,
            lambda: models.stg_savings_transactions(self.raw_txns_at(as_of), self.raw_plans_at(as_of)),
        )

    def fact(self, as_of: datetime = LAST_RUN) -> DataFrame:
        return self._model(
            "fact_savings_transactions",
            schemas.FACT_SAVINGS_TRANSACTIONS,
            as_of,
            lambda: models.fact_savings_transactions(self.stg_savings_transactions(as_of), self.dim_users(as_of)),
        )

    def fact_measures(self, as_of: datetime = LAST_RUN) -> DataFrame:
        """The fact without its users: read from the fact if it is built, else from transactions alone."""
        if self.models_at(as_of).has("fact_savings_transactions"):
            return self.fact(as_of).drop("user_key")
        return models.fact_measures(self.raw_txns_at(as_of))

    # --- incremental models ---------------------------------------------------------------
    def stg_savings_transactions_incremental(self, first: datetime, second: datetime) -> DataFrame:
        """Staged transactions built in full at ``first``, then refreshed incrementally at ``second``."""
        from .incremental import materialize_incremental
        from .table_sync import changed_as_of

        key = ("stg_incremental", first, second)
        if key not in self._built:
            wh = self.warehouse(f"incremental_{_stamp(first)}_{_stamp(second)}")
            done = "stg_savings_transactions_sequence_done"
            if wh.has(done):
                self._built[key] = wh.table("stg_savings_transactions")
                return self._built[key]
            for ts in (first, second):
                plans = self.raw_plans_at(ts)

                def changed(_: DataFrame, mark: datetime, ts: datetime = ts, plans: DataFrame = plans) -> DataFrame:
                    # The rows of the model changed since the mark, from the images that can hold them instead of all.
                    return models.stg_savings_transactions(changed_as_of(self.txn_history, "txn_id", ts, mark), plans)

                model = models.stg_savings_transactions(self.raw_txns_at(ts), plans)
                result = materialize_incremental(wh, "stg_savings_transactions", model, "txn_id", "updated_at", changed, committed_at=ts)
            wh.commit({done: wh.path("stg_savings_transactions")})
            self._built[key] = result
        return self._built[key]

    def fact_incremental(self, first: datetime, second: datetime) -> DataFrame:
        """The fact built in full at ``first`` (inputs as of then), then refreshed at ``second``."""
        from .incremental import materialize_incremental, newer_than_target

        key = ("fact_incremental", first, second)
        if key not in self._built:
            wh = self.warehouse(f"incremental_{_stamp(first)}_{_stamp(second)}")
            done = "fact_savings_transactions_sequence_done"
            if wh.has(done):
                self._built[key] = wh.table("fact_savings_transactions")
                return self._built[key]
            for ts in (first, second):
                model = models.fact_savings_transactions(self.stg_savings_transactions(ts), self.dim_users(ts))
                result = materialize_incremental(wh, "fact_savings_transactions", model, "txn_id", "txn_timestamp", newer_than_target, committed_at=ts)
            wh.commit({done: wh.path("fact_savings_transactions")})
            self._built[key] = result
        return self._built[key]

    # --- parsed documents -----------------------------------------------------------------
    def parsed_docs(self) -> DataFrame:
        from .user_documents import parse_lines

        return parse_lines(self.user_docs)

    def winners(self) -> DataFrame:
        """Winning document per export and user, written once so later steps reuse it."""
        from .user_documents import winning_documents

        key = ("winners",)
        wh = self.warehouse("documents")
        if key not in self._built and wh.has("winning_documents"):
            self._built[key] = wh.table("winning_documents")
        if key not in self._built:
            path = wh.stage("winning_documents", winning_documents(self.parsed_docs()))
            wh.commit({"winning_documents": path})
            self._built[key] = self.spark.read.parquet(path)
        return self._built[key]
