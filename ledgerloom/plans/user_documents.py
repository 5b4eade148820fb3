"""User-document exports: parsing, validation, winners per key, and the content-hash sync.

An export is a set of JSON text lines. A line is usable when it is a JSON object whose ``Uid``
is a non-empty string (kept exactly) or a number (its decimal text). Within one export,
identical lines count once and among documents sharing a ``Uid`` the greatest ``_id.$oid``
wins, then the greatest body. The sync compares each winner's content digest with the digest
stored for its ``Uid``, writes only new and changed users, keeps the first-seen extraction
time, and records a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from .. import schemas
from ..functions import documents as docs
from ..operators import cdc
from ..operators.merge import upsert_preserving
from ..sources.warehouse import Warehouse

_LANDED_KEYS = [docs.DOCUMENT_ID, docs.BUSINESS_KEY, *docs.LANDED_USER_FIELDS]

RUN_STATS = schemas._schema(
    ("run_ts", schemas.TS, True),
    ("fetched", schemas.LongType(), True),
    ("unusable", schemas.LongType(), True),
    ("inserted", schemas.LongType(), True),
    ("updated", schemas.LongType(), True),
    ("unchanged", schemas.LongType(), True),
    ("raw_users_path", schemas.STR, True),
)
RUN_STAT_COLUMNS = ["run_ts", "fetched", "unusable", "inserted", "updated", "unchanged"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (snapshot_at, body) lines once and project the landed fields.

    Keeps ``body`` and the parsed top-level object ``doc`` for later steps. A line that is not
    a JSON object gets ``is_object`` false, NULL fields, ``has_state`` false and no extra fields.
    The projection is staged: each field's JSON type is computed once and then referenced.
    """
    probed = {"id": docs.DOCUMENT_ID, "uid": docs.BUSINESS_KEY, **{col: name for name, col in docs.LANDED_USER_FIELDS.items()}}
    values = [f"{docs.field_sql('doc', name)} AS _v_{alias}" for alias, name in probed.items()]
    values.append("try_variant_get(element_at(doc, '_id'), '$[\\'$oid\\']', 'variant') AS _v_oid")
    types = [f"{docs.json_type_sql(f'_v_{alias}')} AS _t_{alias}" for alias in [*probed, "oid"]]

    def text_if(alias: str, *kinds: str) -> str:
        allowed = ", ".join(docs.sql_literal(k) for k in kinds)
        return f"CASE WHEN _t_{alias} IN ({allowed}) THEN {docs.as_text_sql(f'_v_{alias}')} END"

    landed = [f"{text_if(col, 'string')} AS {col}" for col in docs.LANDED_USER_FIELDS.values()]
    return (
        lines.selectExpr("snapshot_at", "body", f"{docs.parse_object_sql('body')} AS doc")
        .selectExpr("*", *values)
        .selectExpr("*", *types)
        .selectExpr(
            "snapshot_at",
            "body",
            "doc",
            "doc IS NOT NULL AS is_object",
            f"coalesce(CASE WHEN _t_id = 'object' THEN {text_if('oid', 'string')} END, {text_if('id', 'string')}) AS oid",
            f"{text_if('uid', 'string', 'number')} AS uid",
            *landed,
            "coalesce(array_contains(map_keys(doc), 'state'), false) AS has_state",
            f"coalesce({docs.other_keys_sql('doc', _LANDED_KEYS)}, cast(array() as array<string>)) AS extra_fields",
        )
    )


def is_usable(parsed_uid="uid", is_object="is_object"):
    return F.col(is_object) & F.col(parsed_uid).isNotNull() & (F.col(parsed_uid) != F.lit(""))


def rejection_reason():
    """Why the sync skips a line: ``not_json`` or ``no_key``; NULL for accepted lines."""
    return F.when(~F.col("is_object"), F.lit("not_json")).when(
        F.col("uid").isNull() | (F.col("uid") == F.lit("")), F.lit("no_key")
    )


def parse_user_documents(user_docs: DataFrame) -> DataFrame:
    """One row per export line (repeats included) with the landed fields and shape flags."""
    return parse_lines(user_docs).select(*schemas.columns(schemas.PARSED_USER_DOCS))


def validate_user_documents(user_docs: DataFrame) -> DataFrame:
    """The lines the sync rejects, with the reason; accepted lines are absent."""
    parsed = parse_lines(user_docs)
    return parsed.select("snapshot_at", "body", rejection_reason().alias("reason")).where(F.col("reason").isNotNull())


def accepted_lines(user_docs: DataFrame) -> DataFrame:
    """The lines that flow on to the sync."""
    return parse_lines(user_docs).where(is_usable()).select("snapshot_at", "body")


def winning_documents(parsed: DataFrame) -> DataFrame:
    """Per export and ``Uid``, the winning document with its landed fields and content digest.

    Repeated lines and rival documents of one key are resolved by a hash aggregation of
    ``max(struct(oid, body, fields))``, with map-side combining, so copies never meet in one
    task. Only the winners are parsed again, for their digest.
    """
    fields = list(docs.LANDED_USER_FIELDS.values())
    usable = parsed.where(is_usable())
    best = usable.groupBy("snapshot_at", "uid").agg(F.max(F.struct("oid", "body", *fields)).alias("w"))
    flat = best.select("snapshot_at", "uid", *[F.col(f"w.{c}").alias(c) for c in ["oid", "body", *fields]])
    reparsed = flat.select("*", docs.parse_object("body").alias("_doc"))
    return reparsed.select("snapshot_at", "uid", "oid", *fields, docs.record_hash("_doc").alias("record_hash"))


def user_record_hash(user_docs: DataFrame) -> DataFrame:
    """Content digest of each winning document per export."""
    return winning_documents(parse_lines(user_docs)).select("snapshot_at", "uid", "record_hash")


def duplicate_uid_documents(user_docs: DataFrame) -> DataFrame:
    """Business keys carried by two or more distinct documents (``_id``) in one export."""
    usable = parse_lines(user_docs).where(is_usable())
    per_key = usable.groupBy("snapshot_at", "uid").agg(
        F.count_distinct("oid").alias("documents"), F.max("oid").alias("winning_oid")
    )
    return per_key.where(F.col("documents") >= 2).select("snapshot_at", "uid", "documents", "winning_oid")


def current_checkpoints(warehouse: Warehouse, initial: DataFrame | None) -> DataFrame:
    """The warehouse's checkpoint table; the given initial table before the first commit."""
    if warehouse.has("cdc_metadata") or initial is None:
        return warehouse.table("cdc_metadata", schemas.CDC_METADATA)
    return initial.select(*schemas.columns(schemas.CDC_METADATA))


def synced_exports(warehouse: Warehouse) -> dict[datetime, str | None]:
    """The committed runs in order, each with the path of the raw user table it left behind."""
    if not warehouse.has("user_sync_runs"):
        return {}
    return {r.run_ts: r.raw_users_path for r in warehouse.table("user_sync_runs", RUN_STATS).orderBy("run_ts").collect()}


def stage_user_export(warehouse: Warehouse, export_lines: DataFrame, run_ts: datetime, checkpoints: DataFrame) -> tuple[dict, dict[str, str], DataFrame]:
    """Write what one sync run of one export changes, without committing it.

    Returns the run's statistics, the written versions of ``raw_users`` and the run log, and the
    checkpoints after the run. An empty export leaves its checkpoint alone.
    """
    spark, versions = warehouse.spark, {}
    if export_lines.isEmpty():
        stats = {"run_ts": run_ts, "fetched": 0, "unusable": 0, "inserted": 0, "updated": 0, "unchanged": 0}
    else:
        raw = warehouse.table("raw_users", schemas.RAW_USERS)
        lines = Observation("export_lines")
        parsed = parse_lines(export_lines).observe(lines, F.count(F.lit(1)).alias("fetched"), F.count_if(~is_usable()).alias("unusable"))
        classified = cdc.classify_changes(winning_documents(parsed), raw, "uid").persist()
        try:
            counts = cdc.change_counts(classified)
            seen = lines.get
            stats = {
                "run_ts": run_ts,
                "fetched": int(seen.get("fetched", 0)),
                "unusable": int(seen.get("unusable", 0)),
                "inserted": counts.get("insert", 0),
                "updated": counts.get("update", 0),
                "unchanged": counts.get("unchanged", 0),
            }
            if stats["inserted"] + stats["updated"] > 0:
                stamp = wall_clock(run_ts)
                fields = ["uid", "first_name", "last_name", "occupation", "state", "record_hash"]
                changes = classified.where(F.col("change") != "unchanged").select(*fields, stamp.alias("extracted_at"), stamp.alias("updated_at"))
                versions["raw_users"] = warehouse.stage_merge(
                    "raw_users", schemas.RAW_USERS, "uid", changes, lambda stored, changed: upsert_preserving(stored, changed, "uid", keep=["extracted_at"]), stats["inserted"]
                )
        finally:
            classified.unpersist()
        checkpoints = cdc.record_checkpoint(checkpoints, cdc.USERS_SOURCE, stats["fetched"], run_ts)
    stats["raw_users_path"] = versions.get("raw_users") or warehouse.path("raw_users")
    log = warehouse.table("user_sync_runs", RUN_STATS).unionByName(spark.createDataFrame([stats], RUN_STATS))
    versions["user_sync_runs"] = warehouse.stage("user_sync_runs", log.coalesce(1))
    return stats, versions, checkpoints


def sync_user_export(
    warehouse: Warehouse,
    export_lines: DataFrame,
    run_ts: datetime,
    initial_checkpoints: DataFrame | None = None,
    with_versions: Callable[[dict[str, str]], dict[str, str]] | dict[str, str] | None = None,
) -> dict:
    """One hash-based sync run of one export into ``raw_users``; returns the run statistics.

    The table, the checkpoint (lines fetched) and the run log become current in one commit, along
    with ``with_versions`` of the caller, which may depend on the run's own versions.
    """
    stats, versions, checkpoints = stage_user_export(warehouse, export_lines, run_ts, current_checkpoints(warehouse, initial_checkpoints))
    if stats["fetched"]:
        versions["cdc_metadata"] = warehouse.stage("cdc_metadata", checkpoints.coalesce(1))
    more = with_versions(versions) if callable(with_versions) else with_versions
    warehouse.commit({**versions, **(more or {})}, run_ts)
    return stats


def sync_user_documents(
    warehouse: Warehouse,
    user_docs: DataFrame,
    runs,
    initial_checkpoints: DataFrame | None = None,
) -> DataFrame:
    """Sync each export not synced before, in run order; returns the raw user table after the last run."""
    done = synced_exports(warehouse)
    for run_ts in (r for r in runs if r not in done):
        export = user_docs.where(F.col("snapshot_at") == wall_clock(run_ts))
        sync_user_export(warehouse, export, run_ts, initial_checkpoints)
    return warehouse.table("raw_users", schemas.RAW_USERS)


def replay_user_exports(winners: DataFrame, runs) -> DataFrame:
    """The raw user table that syncing ``runs`` in order produces, computed in one pass.

    For backfills: instead of one sync per export, each user's winning documents (at most one
    per export) are ordered by export time. ``extracted_at`` is the first export carrying the
    user, ``updated_at`` the latest export whose digest differs from the previous export that
    carried it (else the first), and the fields and digest come from the latest document.
    """
    from pyspark.sql.window import Window

    stamps = [wall_clock(r) for r in runs]
    chosen = winners.where(F.col("snapshot_at").isin(*stamps))
    by_user = Window.partitionBy("uid").orderBy("snapshot_at")
    prev_hash = F.lag("record_hash").over(by_user)
    first = F.lag("snapshot_at").over(by_user).isNull()
    changed = first | prev_hash.isNull() | (prev_hash != F.col("record_hash"))
    marked = chosen.select("*", F.when(changed, F.col("snapshot_at")).alias("_changed_at"))
    agg = marked.groupBy("uid").agg(
        F.min("snapshot_at").alias("extracted_at"),
        F.max("_changed_at").alias("updated_at"),
        F.max(F.struct("snapshot_at", "first_name", "last_name", "occupation", "state", "record_hash")).alias("_last"),
    )
    return agg.select(
        "uid",
        *[F.col(f"_last.{c}").alias(c) for c in ("first_name", "last_name", "occupation", "state", "record_hash")],
        "extracted_at",
        "updated_at",
    )
