"""Benchmark items that stand in documents, as a prefix-filtered join of shingle sets.

A window of an item is a set of shingles, and a document holds the window only if it holds all of
them. So one shingle of each window is enough to find every candidate: the one that stands in the
fewest places of the documents. That place must leave room for the words before and after it, and
around it the document must hold the window's other shingles, each at its own distance.

All steps are joins and aggregations of column expressions. The items' shingles are broadcast up to
a fixed number of them, and shuffled beyond it; texts never are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import saved, whole_text
from ledgerloom.operators.relational import union_all

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


BROADCAST_ROWS = 1_000_000  # of a few numbers each


def benchmark_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case: digits, letters and all beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS), "")


def _shingles(words: str, lengths: list[int]) -> Column:
    """(at, key) of every run of so many consecutive words."""

    def keyed(length: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - length)
        each = F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.col(words)[i + j] for j in range(length)]).alias("key")))
        return F.when(F.size(words) >= length, each).otherwise(F.array().cast("array<struct<at:int,key:bigint>>"))

    return F.concat(*map(keyed, lengths))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item, words) of every run of ``window`` words of an item, or of all its words if it has fewer."""
    worded = items.select(F.col(id_col).cast("string").alias("item"), benchmark_words(whole_text(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length))
    return worded.select("item", F.explode(runs).alias("words")).distinct()


def rarest_shingles(shingles: DataFrame, found: DataFrame) -> DataFrame:
    """(key, before, after, window): each window's rarest shingle and where it stands among the others.

    ``found`` has a row for every place where a shingle stands in a document. A window with a
    shingle that stands nowhere cannot occur and is left out.
    """
    seen = shingles.join(found.groupBy("key").count(), "key", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    least = seen.groupBy("window").agg(F.min(F.struct("count", "at", "key")).alias("least"), F.max("at").alias("last")).where("least.count > 0")
    return least.select("least.key", F.col("least.at").alias("before"), (F.col("last") - F.col("least.at")).alias("after"), "window")


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10, shingle: int = 5
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the document's words inside any occurrence of a window of an item, ``n_items``
    the items with such windows. The digest is of their identifiers, sorted as strings and joined by
    commas. A null text has no words. Rows that repeat an identifier are judged each by its own text.
    Items without an identifier hit words, but are neither counted nor listed.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    held = saved(item_windows(items, item_col, item_text_col, window).select("item", "words", F.xxhash64("words").alias("window")), "item-windows")
    windows = held.select("window", "words").distinct()
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect())  # at most ``shingle`` values
    counted = rows.select("doc_id", "digest", F.size(F.array_remove(F.split("text", BETWEEN_WORDS_ANY_CASE), "")).alias("n_words"))
    if not lengths:
        return counted.select("doc_id", F.col("n_words").cast("long"), *_hits(F.lit(0), F.array().cast("array<string>")))

    # A window of few words is one shingle of its own length; all others have shingles of full length.
    mine = [windows.where(F.least(F.size("words"), F.lit(shingle)) == n).select("window", F.size("words").alias("length"), F.inline(_shingles("words", [n]))) for n in lengths]
    shingles = saved(union_all(*mine), "item-shingles")
    few = shingles.count() <= BROADCAST_ROWS

    def small(frame: DataFrame) -> DataFrame:
        return F.broadcast(frame) if few else frame

    worded = rows.select("doc_id", "digest", benchmark_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    places = worded.select("doc_id", "digest", "n_words", F.inline(_shingles("words", lengths)))
    found = saved(places.join(small(shingles.select("key").distinct()), "key"), "shared-shingles")

    rarest = saved(rarest_shingles(shingles, found), "rarest-shingles")
    fits = (F.col("at") >= F.col("before")) & (F.col("at") + F.col("after") < F.col("n_words"))
    candidates = found.join(small(rarest), "key").where(fits).select("doc_id", "digest", "window", (F.col("at") - F.col("before")).alias("start")).distinct()
    due = candidates.join(small(shingles.withColumnRenamed("key", "due")), "window").withColumn("place", F.col("start") + F.col("at")).drop("at")
    there = found.select(F.col("doc_id").alias("id"), F.col("digest").alias("of"), "at", "key").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")) & (F.col("place") == F.col("at")) & (F.col("due") == F.col("key"))
    whole = due.join(there, same, "left").groupBy("doc_id", "digest", "window", "start", "length").agg(F.count_if(F.col("key").isNull()).alias("missing"))
    occurrences = saved(whole.where("missing = 0").drop("missing"), "window-occurrences")

    spans = occurrences.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    listed = occurrences.select("doc_id", "digest", "window").distinct().join(held.select("window", "item"), "window")
    listed = listed.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    both = spans.join(listed.withColumnsRenamed({"doc_id": "id", "digest": "of"}), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")))
    both = both.select("doc_id", "digest", _covered("spans").alias("hit"), "items")
    same_row = counted["doc_id"].eqNullSafe(both["doc_id"]) & (counted["digest"] == both["digest"])
    out = counted.join(both, same_row, "left")
    return out.select(counted["doc_id"], F.col("n_words").cast("long"), *_hits(F.coalesce("hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))))


def _covered(spans: str) -> Column:
    """How many words sorted and perhaps overlapping spans cover."""

    def longer(sofar: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct((sofar["n"] + F.greatest(F.lit(0), end - F.greatest(span["start"], sofar["end"]))).alias("n"), F.greatest(sofar["end"], end).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), longer)["n"]


def _hits(hit: Column, items: Column) -> list[Column]:
    return [
        hit.cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    ]
