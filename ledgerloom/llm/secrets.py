"""Secrets in running text: fixed patterns, and values in a credential context that are hard to guess.

How hard a value is to guess is the least cost of cutting it into parts that an attacker tries
in order: common words, dates, repeats, keyboard walks, and single characters by brute force.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import prepare, whole_text

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED = r"""["']?\x20*[:=]\x20*"""
# "Bypass:" and "compass:" name no password, and a plain word behind "auth:" or "credential:" is prose.
PASS = r"(?<!by)(?<!com)(?<!sur)(?<!tres)(?<!over)(?<!under)pass"
PROSE = rf"(?!{ASSIGNED}(?-i:[A-Z]?[a-z]+)(?:[\s.,;:!?)]|\Z))"
NAME = rf"(?:pass(?:word|wd|phrase|code)|{PASS}|pwd|secret|token|api_?key|(?:credentials?|auth){PROSE}|private_?key|access_?key){ASSIGNED}"
# A value in quotes runs to the closing quote. Without quotes it runs to the next space, and a mark
# such as a comma ends it only at the end of a word, before a tag or before the next name and value.
CONTEXT = re.compile(
    rf"""{NAME}(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?(?!{NAME})("""
    r"""(?:[^\s"'<>,;&]|(?!["'>,;]["'<>,;.)\]}]{0,3}(?:\s|\Z)|</?[a-z][^<>]*>|["',;&]{1,3}[a-z_][\w.-]*["']?\x20?[:=])["'<>,;&])+))""",
    re.IGNORECASE | re.ASCII,
)
# Eight random letters of one case cost 37.6, less where they hold a short word by chance.
LEAST_COST = 36.0

# Common words of passwords, most common first.
WORDS = (
    "password love dragon monkey letmein football baseball master sunshine princess welcome shadow ashley michael "
    "superman batman trustno hello freedom whatever qazwsx login admin secret root user test guest default changeme "
    "pass passwd token access account server system office summer winter spring autumn monday friday january june july "
    "august october november december computer internet google apple orange banana cheese cookie coffee chocolate "
    "flower purple yellow silver golden diamond tiger eagle falcon charlie jordan thomas daniel jessica jennifer andrew "
    "hunter ranger soldier killer pepper ginger maggie buster soccer hockey player london paris berlin madrid example "
    "sample none null true false value string key your my the new old required disabled enabled optional provided"
).split()
RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST_WORD = max(map(len, WORDS))
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
BESIDE = {(a, b) for row in ROWS for x, y in zip(row, row[1:], strict=False) for a, b in ((x, y), (y, x))}
LEET = str.maketrans("013457@$", "oieastas")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _alphabet(value: str) -> int:
    """How many characters there are of the kinds that the value uses."""
    other = not all(c.isdigit() or c.islower() or c.isupper() for c in value)
    return 10 * any(map(str.isdigit, value)) + 26 * any(map(str.islower, value)) + 26 * any(map(str.isupper, value)) + 33 * other


def guess_cost(value: str) -> float:
    """Log2 of the guesses that the cheapest segmentation of the whole value takes."""
    low = value.lower()
    plain, best = low.translate(LEET), [0.0] + [math.inf] * len(value)
    alphabet, dates = _alphabet(value), {}
    for start in range(len(value)):
        if found := DATE.match(value, start):
            dates.setdefault(found.end(), []).append(start)
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        if end > 1:
            repeat = repeat if low[end - 1] == low[end - 2] else end - 1
            walk = walk if (low[end - 2], low[end - 1]) in BESIDE else end - 1
        cost = best[end - 1] + math.log2(alphabet)
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            if rank := RANK.get(plain[start:end]):
                changed = (value[start:end] != low[start:end]) + (plain[start:end] != low[start:end])
                cost = min(cost, best[start] + math.log2(rank) + 1 + 2 * changed)
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + math.log2(366 * 100))
        if end - repeat > 2:
            cost = min(cost, best[repeat] + math.log2(alphabet * (end - repeat)))
        if end - walk > 2:
            cost = min(cost, best[walk] + math.log2(2 * 47 * (end - walk)))
        best[end] = cost
    return best[-1]


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Where each value in a credential context starts and ends."""
    return (m.span(m.lastindex) for m in CONTEXT.finditer(text))


def _reach(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """The sorted starts of spans, and how far the first 0, 1, 2, ... of them reach."""
    ordered = sorted(spans)
    return [start for start, _, _ in ordered], list(accumulate((end for _, _, end in ordered), max, initial=0))


def secret_spans(text: str, least_cost: float = LEAST_COST) -> list[tuple[int, int, int]]:
    """All spans as (start, kind's place in KINDS, end), in that order; offsets in code points.

    ``guess`` is a value in a credential context that costs 2**least_cost guesses or more and
    that no pattern covers already.
    """
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        starts, reach = _reach(spans)
        for start, end in _values(text):
            if reach[bisect_right(starts, start)] < end and guess_cost(text[start:end]) >= least_cost:
                spans.append((start, 3, end))
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _mapped(docs: DataFrame, work, columns: str, id_col: str, text_col: str) -> DataFrame:
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")


def find_secrets(docs: DataFrame, least_cost: float = LEAST_COST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text: doc_id, n_assign, n_access, n_hex, n_guess, base_sha256, spans.

    base_sha256 is the digest of the fixed patterns' spans alone. Null and empty texts have none.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(t, least_cost) for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in s) for s in found], pa.int64()) for kind in range(4)]
            base = [hashlib.sha256(_listed([x for x in s if x[1] < 3]).encode()).hexdigest() for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(base, pa.string()), pa.array(map(_listed, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"],
            )

    return _mapped(docs, scan, "n_assign bigint, n_access bigint, n_hex bigint, n_guess bigint, base_sha256 string, spans string", id_col, text_col)


def redact(text: str, mark: str = "[secret]", least_cost: float = LEAST_COST) -> str:
    """The text with each run of overlapping secrets replaced by a mark.

    Where a secret covers part of a value in a credential context, the whole value goes.
    """
    out, done, spans = [], 0, secret_spans(text, least_cost)
    starts, reach = _reach(spans)
    wider = [(start, 3, end) for start, end in _values(text) if reach[bisect_left(starts, end)] > start] if spans else []
    for start, _, end in sorted(spans + wider):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, least_cost: float = LEAST_COST, text_col: str = "text") -> DataFrame:
    """The same rows and columns with the secrets in the text replaced by a mark; null stays null."""

    def masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [t if t is None else redact(t, least_cost=least_cost) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    prepare(docs.sparkSession)
    return docs.mapInArrow(masked, docs.schema)
