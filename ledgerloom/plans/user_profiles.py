"""Typed user profiles from the document fields that the synced user table leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.documents import BUSINESS_KEY, DOCUMENT_ID, LANDED_USER_FIELDS, field_sql, other_keys_sql, parse_object
from .user_documents import is_usable

PROFILE_FIELDS = ("channel", "tier", "notes", "referrals", "kyc", "tags", "createdAt")
_UTC_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z\z"


def _typed(value: str, json_type: str, sql_type: str) -> tuple[Column, Column]:
    """A JSON value of the expected type, else NULL, and whether it is something else than missing or null."""
    found = F.expr(f"schema_of_variant({value})")
    read = F.expr(f"CASE WHEN schema_of_variant({value}) = '{json_type}' THEN try_variant_get({value}, '$', '{sql_type}') END")
    return read, F.coalesce(~found.isin(json_type, "VOID"), F.lit(False))


def _not_object(value: str) -> Column:
    kind = F.expr(f"schema_of_variant({value})")
    return F.coalesce(~kind.startswith("OBJECT") & (kind != "VOID"), F.lit(False))


def user_profiles(parsed_docs: DataFrame) -> DataFrame:
    """One row per user, from the user's newest document: typed fields, and what didn't fit.

    A missing field or JSON null gives NULL. So does a value of another type, whose top-level field
    is then listed in ``mistyped``; a whole number must be written in digits, since 3.0 is none.
    ``unmapped`` lists the fields that neither this table nor the synced user table holds. Each
    user's newest document is found by one aggregation, and only that document is parsed for its fields.
    """
    usable = parsed_docs.where(is_usable())
    newest = usable.groupBy("uid").agg(F.max(F.struct("snapshot_at", "oid", "body")).alias("last")).select("uid", parse_object("last.body").alias("doc"))
    inside = {"kyc_level": ("kyc", "level"), "kyc_verified": ("kyc", "verified"), "created": ("createdAt", "$date")}
    values = [F.expr(field_sql("doc", name)).alias(f"_{name}") for name in PROFILE_FIELDS]
    nested = [F.expr(f"""try_variant_get(_{field}, "$['{name}']", 'variant')""").alias(f"_{alias}") for alias, (field, name) in inside.items()]
    docs = newest.select("uid", "doc", *values).select("*", *nested, F.expr("try_cast(_tags AS array<variant>)").alias("_items"))

    texts = {name: _typed(f"_{name}", "STRING", "string") for name in ("channel", "tier", "notes")}
    referrals, odd_referrals = _typed("_referrals", "BIGINT", "bigint")
    level, odd_level = _typed("_kyc_level", "BIGINT", "bigint")
    verified, odd_verified = _typed("_kyc_verified", "BOOLEAN", "boolean")
    created, odd_created = _typed("_created", "STRING", "string")
    stamp = F.when(created.rlike(_UTC_TEXT), F.rtrim(created, F.lit("Z")).try_cast("timestamp_ntz"))
    tags = F.expr("CASE WHEN forall(_items, x -> coalesce(schema_of_variant(x) = 'STRING', false)) THEN transform(_items, x -> variant_get(x, '$', 'string')) END")
    faults = {
        **{name: odd for name, (_, odd) in texts.items()},
        "referrals": odd_referrals,
        "kyc": _not_object("_kyc") | odd_level | odd_verified,
        "createdAt": _not_object("_createdAt") | odd_created | (created.isNotNull() & stamp.isNull()),
        "tags": F.coalesce(F.expr("schema_of_variant(_tags)") != "VOID", F.lit(False)) & tags.isNull(),
    }
    return docs.select(
        "uid",
        stamp.alias("created_at"),
        texts["channel"][0].alias("channel"),
        texts["tier"][0].alias("tier"),
        referrals.alias("referrals"),
        level.alias("kyc_level"),
        verified.alias("kyc_verified"),
        tags.alias("tags"),
        texts["notes"][0].alias("notes"),
        F.array_compact(F.array(*[F.when(faults[name], F.lit(name)) for name in sorted(faults)])).alias("mistyped"),
        F.expr(other_keys_sql("doc", [DOCUMENT_ID, BUSINESS_KEY, *LANDED_USER_FIELDS, *PROFILE_FIELDS])).alias("unmapped"),
    )
