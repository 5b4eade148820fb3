"""Erasing the personal data of users that are gone from the source.

The document sync keeps users that later exports lack. Here their names, occupation, region and
content digest go from every stored table that has them, and so do the superseded versions of these
tables. Identifiers and times stay: the surrogate keys of the users, and with them all facts, remain
as they were. A user who comes back is filled in again by the next sync, as the digest is gone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import wall_clock
from ..operators.merge import replace_by_key
from ..sources.warehouse import Warehouse
from . import models
from .user_documents import RUN_STATS, is_usable, parse_lines
from .user_history import FIELDS

DEPARTED = schemas._schema(("uid", schemas.STR, False), ("departed_at", schemas.TS, False))


def departed_users(user_docs: DataFrame, newest: datetime) -> DataFrame:
    """(uid, departed_at): users that the ``newest`` export lacks, and the first export after their last one.

    A user who was missing and came back has not departed. If no line of the newest export is
    usable, nobody has.
    """
    user_docs = user_docs.where(F.col("snapshot_at") <= wall_clock(newest))
    lines = parse_lines(user_docs).select("snapshot_at", is_usable().alias("usable"), "uid")
    exports = lines.groupBy("snapshot_at").agg(F.max("usable").alias("usable"))
    times = sorted((r.snapshot_at, r.usable) for r in exports.collect())  # a row per export
    if (newest, True) not in times:
        return user_docs.sparkSession.createDataFrame([], DEPARTED)
    last = lines.where("usable").groupBy("uid").agg(F.max("snapshot_at").alias("last"))
    following = F.filter(F.array(*[wall_clock(t) for t, _ in times]), lambda t: t > F.col("last"))
    return last.where(F.col("last") < wall_clock(newest)).select("uid", F.array_min(following).alias("departed_at"))


def erased(rows: DataFrame, gone: DataFrame, key: str = "uid") -> DataFrame:
    """The rows with nothing personal left in those whose key is among the ``gone``."""
    marked = rows.join(gone.select(F.col("uid").alias(key), F.lit(True).alias("_gone")), key, "left")
    personal = {*FIELDS, "record_hash"}
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in rows.columns])


def erase_departed_users(warehouse: Warehouse, user_docs: DataFrame, newest: datetime, histories: tuple[str, ...] = ("user_history",)) -> tuple[DataFrame, list[str]]:
    """Erase departed users from ``raw_users`` and stored histories, and rebuild the user dimension.

    Returns the raw users with ``departed_at``, and the folders with superseded versions that earlier
    processes wrote: these still hold the values and are for the owner of the storage to remove.
    Only buckets with a user to erase are written, so a second call writes nothing.
    """
    leaving = departed_users(user_docs, newest)
    raw = warehouse.table("raw_users", schemas.RAW_USERS)
    filled = F.coalesce(*[F.col(c) for c in (*FIELDS, "record_hash")]).isNotNull()
    gone = raw.where(filled).join(leaving, "uid").select("uid", "departed_at").persist()
    try:
        known = warehouse.table("departed_users", DEPARTED)
        if not gone.isEmpty():
            versions = {"departed_users": warehouse.stage("departed_users", replace_by_key(known, gone, "uid"))}
            for name in ("raw_users", *histories):
                if warehouse.has(name):
                    schema = warehouse.table(name).schema
                    versions[name] = warehouse.stage_merge(name, schema, "uid", gone, erased)
            users = warehouse.read("raw_users", versions["raw_users"], schemas.RAW_USERS)
            versions["dim_users"] = warehouse.stage("dim_users", models.dim_users(models.stg_users(users)))
            if warehouse.has("user_sync_runs"):
                # Earlier states of the table are given up, so no run points to one any more.
                runs = warehouse.table("user_sync_runs", RUN_STATS).withColumn("raw_users_path", F.lit(versions["raw_users"]))
                versions["user_sync_runs"] = warehouse.stage("user_sync_runs", runs.coalesce(1))
            warehouse.commit(versions)
    finally:
        gone.unpersist()
    left = warehouse.retire(["raw_users", "dim_users", "user_sync_runs", *histories])
    users = warehouse.table("raw_users", schemas.RAW_USERS)
    # Who came back since an earlier erasure has data again.
    away = F.when(F.coalesce(*[F.col(c) for c in (*FIELDS, "record_hash")]).isNull(), F.col("departed_at"))
    return users.join(warehouse.table("departed_users", DEPARTED), "uid", "left").withColumn("departed_at", away), left
