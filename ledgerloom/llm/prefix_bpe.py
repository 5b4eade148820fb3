"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a byte string ends in exactly one token, and that token alone
determines the rest: dropping it leaves the encoding of a shorter prefix. Storing the last
token of each prefix therefore encodes the whole string, makes appending exact, and confines
the work after an edit to the bytes around it.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.common import prepare, whole_text

CACHED_PIECES, CACHED_BYTES = 600_000, 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 text and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks of byte-pair tokens, and which two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._ends.add_word(token.decode("latin-1"), (rank, len(token)))
        self._ends.make_automaton()
        self._beside: dict[tuple[int, int], bool] = {}
        self._alone: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int] | None] = {}

    def merged(self, text: bytes, down_to: int = 1) -> list[int]:
        """Plain byte-pair merging, lowest rank first, until ``down_to`` parts are left; quadratic, for a few tokens' bytes only."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > down_to:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def found(self, text: bytes) -> Iterator[tuple[int, tuple[int, int]]]:
        """Every token in the text by where it ends, longer ones first: (last byte, (token, length))."""
        return self._ends.iter(text.decode("latin-1"))

    def alone(self, token: int) -> bool:
        """Whether merging the bytes of the token gives back the token."""
        known = self._alone.get(token)
        if known is None:
            known = self._alone[token] = self.merged(self.token[token]) == [token]
        return known

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one last; none for a single byte."""
        if token not in self._halves:
            text = self.token[token]
            self._halves[token] = tuple(self.merged(text, 2)) if len(text) > 1 else None
        return self._halves[token]

    def beside(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives back just these two."""
        known = self._beside.get((left, right))
        if known is None:
            if len(self._beside) > 1_000_000:
                self._beside.clear()
            known = self._beside[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges next to the border, latest first: none across it may have come before the one undone.

        Of equal merges, the one further left comes first.
        """
        undone = len(self.ranks), 0
        while True:
            across = self.ranks.get(self.token[left] + self.token[right])
            if across is not None and (across, 1) < undone:
                return False
            a, b = self.halves(left), self.halves(right)
            if a and (left > right or not b):
                undone, left = (left, 0), a[1]
            elif b:
                undone, right = (right, 2), b[0]
            else:
                return True


class PrefixTable:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", []
        self.append(text)

    def _lasts(self, text: bytes, start: int, last: list[int]) -> Iterator[int]:
        """The last tokens of text[:start + 1], text[:start + 2] and so on; the caller adds each to ``last``."""
        beside, alone = self.vocabulary.beside, self.vocabulary.alone
        skipped = max(0, start - self.vocabulary.longest)
        done = start
        for at, (token, length) in self.vocabulary.found(text[skipped:] if skipped else text):
            end = at + skipped + 1
            if end <= done:
                continue
            if end > done + 1:
                break
            before = end - length
            if beside(last[before - 1], token) if before else alone(token):
                done = end
                yield token
        if done < len(text):
            raise ValueError("a byte has no token")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        start, self.text = len(self.text), self.text + more
        for token in self._lasts(self.text, start, self.last):
            self.last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of text[start:end]; returns how many prefixes were worked out anew.

        Behind the edit, work stops once as many prefixes in a row as the longest token has
        bytes end as before: no later prefix can then differ.
        """
        text = self.text[:start] + new + self.text[end:]
        last, old, shift, same = self.last[:start], self.last, len(text) - len(self.text), 0
        for at, token in enumerate(self._lasts(text, start, last), start + 1):
            last.append(token)
            same = same + 1 if at > start + len(new) and old[at - shift - 1] == last[-1] else 0
            if same > self.vocabulary.longest:
                last += old[at - shift :]
                break
        done, self.text, self.last = at - start if len(text) > start else 0, text, last
        return done

    def tokens(self) -> list[int]:
        out, end = [], len(self.text)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.token[out[-1]])
        return out[::-1]


@functools.cache
def split_pattern(last: int = 0x10FFFF) -> re.Pattern[str]:
    """The split pattern in terms of Python's ``re``, for texts with no character above ``last``.

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

    Plain character ranges are several times faster than Unicode properties, and the fewer the faster.
    """
    every = "".join(map(chr, [*range(min(last + 1, 0xD800)), *range(0xE000, last + 1)]))

    def ranges(kind: str) -> str:
        return "".join(f"\\U{ord(m[0][0]):08x}-\\U{ord(m[0][-1]):08x}" for m in regex.finditer(f"{kind}+", every))

    letter, number, space = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\p{White_Space}")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


ABOVE_16_BITS = re.compile("[\U00010000-\U0010ffff]")


def split(text: str) -> list[str]:
    """The pieces of a text, which are encoded separately."""
    last = 0x7F if text.isascii() else 0x10FFFF if ABOVE_16_BITS.search(text) else 0xFFFF
    return split_pattern(last).findall(text)


class TextEncoder:
    """Encodes and decodes texts piece by piece, keeping short pieces it has met."""

    def __init__(self, ranks_path: str):
        self.vocabulary = Vocabulary(read_ranks(ranks_path))
        self._known: dict[str, tuple[int, ...]] = {}

    def piece(self, piece: str) -> tuple[int, ...]:
        known = self._known.get(piece)
        if known is None:
            raw = piece.encode()
            whole = self.vocabulary.ranks.get(raw)
            known = (whole,) if whole is not None else tuple(PrefixTable(self.vocabulary, raw).tokens())
            if len(raw) <= CACHED_BYTES:
                if len(self._known) >= CACHED_PIECES:
                    self._known.clear()
                self._known[piece] = known
        return known

    def encode(self, text: str) -> list[int]:
        return [token for piece in split(text) for token in self.piece(piece)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: doc_id, ids (array of int). Null and empty texts have no ids."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path).encode
        for batch in batches:
            ids = pa.array([encode(t) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return _mapped(docs, encoded, "ids array<int>", id_col, text_col)


def round_trip(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ids_sha256 is the digest of the decimal ids joined by commas, decoded_sha256 that of the
    decoded bytes. Null texts count as empty: no tokens, and the digests of nothing.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(path)
        decimal = [str(i) for i in range(max(coder.vocabulary.token) + 1)].__getitem__
        for batch in batches:
            counts, shas, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = coder.encode(text)
                counts.append(len(ids))
                shas.append(hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(shas, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _mapped(docs, digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def _mapped(docs: DataFrame, work, columns: str, id_col: str, text_col: str) -> DataFrame:
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")
