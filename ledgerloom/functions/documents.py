"""JSON document expressions: parsing, typed field access, key extraction and content digests.

Documents are parsed once into Spark's variant type and read through a
``map<string, variant>`` view of the top-level object, so a missing key (SQL NULL) stays
distinct from a JSON null (a variant null). Everything runs inside the JVM. The expressions
are written as SQL text so that a plan with many of them is built in one call each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level fields landed in the raw user table, by document field name.
LANDED_USER_FIELDS = {"firstName": "first_name", "lastName": "last_name", "occupation": "occupation", "state": "state"}
DOCUMENT_ID = "_id"
BUSINESS_KEY = "Uid"

# JSON type of a value, named by the first character of its JSON text.
_TYPE_BY_HEAD = (
    "map('\"', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean', 'n', 'null', "
    "'-', 'number', '0', 'number', '1', 'number', '2', 'number', '3', 'number', '4', 'number', "
    "'5', 'number', '6', 'number', '7', 'number', '8', 'number', '9', 'number')"
)


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_object_sql(body: str) -> str:
    """The text's one JSON object. It is parsed inside an array before its digest, since the parser ignores what follows a value."""
    both = f"""try_parse_json(concat('[', {body}, ',"', md5({body}), '"]'))"""
    return f"try_cast(if(try_variant_get({both}, '$[1]', 'string') = md5({body}), try_variant_get({both}, '$[0]', 'variant'), null) as map<string,variant>)"


def field_sql(doc: str, name: str) -> str:
    return f"element_at({doc}, {sql_literal(name)})"


def json_type_sql(value: str) -> str:
    return f"element_at({_TYPE_BY_HEAD}, substring(to_json({value}), 1, 1))"


def as_text_sql(value: str) -> str:
    return f"variant_get({value}, '$', 'string')"


def other_keys_sql(doc: str, excluded) -> str:
    banned = ", ".join(sql_literal(k) for k in excluded)
    return f"array_sort(array_distinct(array_except(map_keys({doc}), array({banned}))))"


def content_text_sql(doc: str, excluded=(DOCUMENT_ID,)) -> str:
    banned = ", ".join(sql_literal(k) for k in excluded)
    entry = f"concat(regexp_replace(to_json(array(k)), '^\\\\[|\\\\]$', ''), ': ', to_json(element_at({doc}, k)))"
    return f"concat('{{', array_join(transform(array_sort(array_except(map_keys({doc}), array({banned}))), k -> {entry}), ', '), '}}')"


def parse_object(body) -> Column:
    """The top-level JSON object as ``map<string, variant>``; NULL when the text is not a JSON object."""
    if isinstance(body, str):
        return F.expr(parse_object_sql(body))
    return F.try_parse_json(body).try_cast("map<string,variant>")


def json_type(value: str) -> Column:
    """JSON type of a variant column: string, number, boolean, null, object or array."""
    return F.expr(json_type_sql(value))


def string_field(doc: str, name: str) -> Column:
    """A top-level field's text when it is a JSON string, else NULL."""
    v = field_sql(doc, name)
    return F.expr(f"CASE WHEN {json_type_sql(v)} = 'string' THEN {as_text_sql(v)} END")


def content_text(doc: str, excluded=(DOCUMENT_ID,)) -> Column:
    """Canonical text of a document without ``excluded`` keys.

    Keys are sorted by code point; each entry is ``"key": value`` and entries are joined by
    ``", "`` inside braces. Nested objects come out with sorted keys (variant objects keep
    their keys sorted), so key order at any depth does not matter; a JSON null stays distinct
    from a missing key. For flat documents of ASCII strings, integers, booleans and nulls this
    is exactly the text of a key-sorted JSON dump with the usual separators.
    """
    return F.expr(content_text_sql(doc, excluded))


def record_hash(doc: str, excluded=(DOCUMENT_ID,)) -> Column:
    """MD5 digest (32 lower-case hex characters) of the document's canonical content text."""
    return F.expr(f"md5({content_text_sql(doc, excluded)})")
