"""Document quality by co-training: one classifier reads the content, another the page's metadata.

Both start from labelled documents. In each round, each labels all the other documents of which
it is sure, and the other learns from them. Their calibrated scores are then combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import pieces, prepare, saved, utf8_bytes, whole_text, word_keys

# Bytes that part words: all ASCII but letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
CLASSES = [
    np.array([chr(b).isupper() and b < 128 for b in range(256)]),
    np.array([b < 128 and chr(b).isdigit() for b in range(256)]),
    np.array([b in b" \t\n\r" for b in range(256)]),
    np.array([b in b".,;:'-" for b in range(256)]),
    np.array([33 <= b < 127 and not chr(b).isalnum() and b not in b".,;:'-" for b in range(256)]),
    np.array([b == 10 for b in range(256)]),
]
META = 2 * (len(CLASSES) + 1) + 16 + 32


def page_features(batch: pa.RecordBatch) -> np.ndarray:
    """Length, layout, language and source of each page."""
    body, at = utf8_bytes(batch.column("text"))
    size = np.maximum(np.diff(at), 1)
    shares = [np.diff(np.r_[0, np.cumsum(kind[body])][at]) / size for kind in CLASSES]
    numbers = np.stack([np.log(size) / 10, *shares], 1)
    out = np.zeros((len(size), META))
    out[:, : 2 * numbers.shape[1]] = np.c_[numbers, np.sqrt(numbers)]
    rows = np.arange(len(size))
    for name, start, width in (("lang", META - 48, 16), ("source", META - 32, 32)):
        out[rows, start + np.array([sum(v.encode()) % width for v in batch.column(name).to_pylist()], int)] = 1
    return out


def content_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words of each text as (row, key), and the share of its words that are different."""
    keys, doc = word_keys(*utf8_bytes(batch.column("text")), NOT_LETTER)
    keys = (keys >> np.uint64(32)).astype(np.uint32)
    total = np.bincount(doc, minlength=batch.num_rows)
    order = np.lexsort((keys, doc))
    keys, doc = keys[order], doc[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])] if len(keys) else np.zeros(0, bool)
    kinds = np.bincount(doc[new], minlength=batch.num_rows)
    return doc[new], keys[new], kinds / np.maximum(total, 1)


def _content(words: np.ndarray, variety: np.ndarray) -> np.ndarray:
    """The content view: which of the chosen words each text has, and how varied its words are."""
    return np.c_[words, variety, variety**2, variety < 0.2, np.ones(len(variety))].astype(float)


def pull(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the logistic likelihood; both add up over any split of the rows."""
    p = chance(x @ beta)
    return x.T @ (y - p), (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, start: np.ndarray | None = None, extra: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last column of ``x`` is the constant.

    With ``extra``, the gradient and curvature of rows that lie elsewhere, it takes one step from ``start``.
    """
    beta, penalty = np.zeros(x.shape[1]) if start is None else start, np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    for _ in range(12 if extra is None else 1):
        slope, curve = pull(x, y, beta)
        if extra is not None:
            slope, curve = slope + extra[0], curve + extra[1]
        step = np.linalg.solve(curve + np.diag(penalty), slope - penalty * beta)
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class QualityModel:
    """Both views' coefficients and the combination of their scores."""

    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray


FEATURES = "words binary, variety double, page binary"


def write_features(docs: DataFrame, chosen: np.ndarray) -> DataFrame:
    """Both views of every document in some 300 bytes, written once: a bit for each chosen word, and the page's numbers."""

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            rows, keys, variety = content_words(batch)
            has = np.zeros((batch.num_rows, len(chosen)), bool)
            at = np.minimum(np.searchsorted(chosen, keys), len(chosen) - 1)
            hit = chosen[at] == keys
            has[rows[hit], at[hit]] = True
            words, page = np.packbits(has, axis=1), page_features(batch).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([w.tobytes() for w in words], pa.binary()), pa.array(variety), pa.array([p.tobytes() for p in page], pa.binary())], ["doc_id", "words", "variety", "page"])

    return saved(docs.mapInArrow(features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FEATURES}"), "quality-features")


def both_views(batch: pa.RecordBatch | pa.Table, n_words: int) -> list[np.ndarray]:
    """The content and page view of written features, each with the constant as its last column."""
    bits = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    page = np.frombuffer(b"".join(batch["page"].to_pylist()), np.float32).reshape(batch.num_rows, META)
    return [_content(np.unpackbits(bits, axis=1, count=n_words), batch["variety"].to_numpy()), np.c_[page, np.ones(len(page))].astype(float)]


def informative_words(labelled: DataFrame, n: int) -> np.ndarray:
    """The words whose presence speaks most surely for either label, half for each, counted on Spark."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            rows, keys, _ = content_words(batch)
            names, which = np.unique(keys, return_inverse=True)
            good = np.bincount(which, weights=batch["good"].to_numpy()[rows], minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(np.bincount(which, minlength=len(names))), pa.array(good.astype(np.int64))], ["word", "held", "good"])

    rate = F.lit(labelled.agg(F.avg("good")).first()[0])
    counts = labelled.select("text", "good").mapInArrow(counted, "word long, held long, good long").groupBy("word").agg(F.sum("held").alias("held"), F.sum("good").alias("good"))
    says = (F.col("good") - F.col("held") * rate) / F.sqrt(F.col("held") * rate * (1 - rate) + 1e-9)
    rated = saved(counts.where("held >= 5").select("word", says.alias("says")), "quality-words")
    ends = rated.orderBy("says", "word").limit(n // 2).union(rated.orderBy(F.desc("says"), "word").limit(n // 2))
    return np.unique(np.array([0, *(r.word for r in ends.collect())], np.uint32))  # at most n words


def taught(features: DataFrame, n_words: int, teachers: list[np.ndarray], students: list[np.ndarray], sure: float, slots: int = 16) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """What each view has to learn from all documents of which the other is sure.

    Per view: gradient and curvature at its coefficients, and the number of documents. Each task
    adds up its documents, and a few tasks add up those sums, so the size of what comes back
    depends on the number of words alone.
    """
    sizes = [len(beta) for beta in students]
    ends = np.cumsum([part for n in sizes for part in (n, n * n, 1)])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(ends[-1]), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            sides, parts = both_views(batch, n_words), []
            for i in range(2):
                says = chance(sides[1 - i] @ teachers[1 - i])
                picked = (says > sure) | (says < 1 - sure)
                slope, curve = pull(sides[i][picked], says[picked] > 0.5, students[i])
                parts += [slope, curve.ravel(), [picked.sum()]]
            total += np.concatenate(parts)
            seen += batch.num_rows
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen % slots], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slot", "sums"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1])
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums.as_buffer())
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    partial = features.select("words", "variety", "page").mapInArrow(summed, "slot int, sums binary")
    rows = partial.repartition(slots, "slot").select("sums").mapInArrow(added, "sums binary").collect()  # at most one row per slot
    parts = np.split(sum((np.frombuffer(r.sums) for r in rows), np.zeros(ends[-1])), ends[:-1])
    return [(parts[3 * i], parts[3 * i + 1].reshape(n, n), parts[3 * i + 2][0]) for i, n in enumerate(sizes)]


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, rounds: int = 3, steps: int = 2, words: int = 200, sure: float = 0.97, trust: float = 0.3) -> tuple[QualityModel, DataFrame] | None:
    """Fit the model, and return it with the written features of all documents; None without labels of both kinds.

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id and good (0 or 1). At most
    ``labelled_rows`` labelled documents are used, those with the least hashed identifiers. A fifth
    of them is held back to calibrate and combine the two views. In each round, each view learns
    from all other documents of which the other view is sure, by ``steps`` Newton steps on sums
    over them. Together they weigh ``trust`` times as much as the labelled ones, however many there are.
    """
    known = labels.where("good is not null and doc_id is not null").groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    known = F.broadcast(saved(known.withColumn("held", F.pmod(F.hash("doc_id"), F.lit(5)) == 0), "quality-labels"))
    kinds = {(r.held, r.good) for r in docs.select("doc_id").join(known, "doc_id").select("held", "good").distinct().collect()}
    if len({good for _, good in kinds}) < 2:
        return None
    apart = len(kinds) == 4  # else there are too few to hold any back
    chosen = informative_words(docs.join(known, "doc_id").where(~F.col("held") | F.lit(not apart)), words)
    features = write_features(docs, chosen)

    # A document per identifier, so the rows are bounded even if identifiers repeat.
    first = features.join(known, "doc_id").groupBy("doc_id", "good", "held").agg(F.min(F.struct("words", "variety", "page")).alias("f"))
    table = first.orderBy("doc_id").select("good", "held", "f.*").toArrow()
    sides, good, held = both_views(table, len(chosen)), table["good"].to_numpy(), table["held"].to_numpy()
    learn, held = (~held, held) if apart else (np.ones(len(good), bool), np.ones(len(good), bool))
    views = [fit_logistic(side[learn], good[learn], 2.0) for side in sides]
    others = features.join(known, "doc_id", "left_anti")
    for _ in range(rounds):
        teachers = views
        for _ in range(steps):
            lessons = taught(others, len(chosen), teachers, views, sure)
            weights = [trust * learn.sum() / max(n, trust * learn.sum(), 1) for *_, n in lessons]
            views = [fit_logistic(side[learn], good[learn], 2.0, view, (w * slope, w * curve)) for side, view, w, (slope, curve, _) in zip(sides, views, weights, lessons, strict=True)]
    scores = np.stack([side[held] @ view for side, view in zip(sides, views, strict=True)], 1)
    return QualityModel(*views, fit_logistic(np.c_[np.clip(scores, -8, 8), np.ones(len(scores))], good[held], 0.1)), features


def _pages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) if c in docs.columns else F.lit("") for c in ("lang", "source"))
    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"), lang.alias("lang"), source.alias("source"))


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text", **training) -> DataFrame:
    """Score all documents: doc_id, content_score, page_score, score, kept.

    ``labels`` has doc_id and quality and toxic (0 or 1); a document is good when its quality is
    1 and it is not toxic. ``kept`` means a score (the chance of being good) of ``least`` or
    more. Null texts count as empty, and null languages and sources as "". Without labels of
    both kinds there is nothing to learn, and all documents are kept.
    """
    prepare(docs.sparkSession)
    pages = _pages(docs, id_col, text_col)
    good = labels.select("doc_id", F.when(F.col("quality").isNotNull(), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("good"))
    trained = train(pages, good, **training)
    if trained is None:
        return pages.select("doc_id", *[F.lit(0.5).alias(c) for c in ("content_score", "page_score", "score")], F.lit(True).alias("kept"))
    model, features = trained
    n_words = len(model.content) - 4  # three numbers on variety, and the constant

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                content, page = both_views(batch, n_words)
                views = np.stack([content @ model.content, page @ model.page], 1)
                score = chance(np.clip(views, -8, 8) @ model.combined[:-1] + model.combined[-1])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in (chance(views[:, 0]), chance(views[:, 1]), score, score >= least))], ["doc_id", "content_score", "page_score", "score", "kept"])

    return features.mapInArrow(scored, f"doc_id {pages.schema['doc_id'].dataType.simpleString()}, content_score double, page_score double, score double, kept boolean")
