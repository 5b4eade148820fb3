"""Repair of conversations to turns that alternate, by the cheapest edits.

A conversation is sound when the initials of its roles read ``(s?(ua)+)?``. Edits keep, rerole,
delete or insert a turn. Each path through the choices weighs one whole number: its cost stands in the
high digits, and the initials of its edits in the low ones, the first edit highest, with zeros after
the last. The least number is therefore the cheapest repair and, of equally cheap ones, the first in
alphabetical order.

A conversation streams through its task turn by turn. Only the best path to each of four states is
held, with a running digest of its text. Initials on which all paths agree are settled and leave
the numbers, so that these stay short however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.common import partitions, prepare

WHITE = " \t\n\v\f\r"
LETTERS = " DIKR"  # in alphabetical order; a place without an edit is zero
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
BITS = 3
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5
# No state can make up for more than this: two inserted turns lead from any state to any other.
HOPELESS = 10
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
LEGAL = {"su", "ua", "au"}

REPAIRED = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class Path:
    """The best repair that ends in one state: its weight, how many edits the weight holds, and its text so far."""

    __slots__ = ("edits", "text", "weight")

    def __init__(self, weight: int, edits: int, text):
        self.weight, self.edits, self.text = weight, edits, text


class Repair:
    """The cheapest repair of the turns given so far."""

    def __init__(self):
        self.width = 32
        self.settled: list[str] = []
        self.paths = {NOTHING: Path(0, 0, None)}

    def _weight(self, path: Path, edit: int, cost: int) -> int:
        return path.weight + (cost << BITS * self.width) + (edit << BITS * (self.width - 1 - path.edits))

    def _offer(self, best: dict, state: int, weight: int, path: Path, line: str | None) -> None:
        if state not in best or weight < best[state][0]:
            best[state] = (weight, path, line)

    def _take(self, best: dict) -> dict[int, Path]:
        taken = {}
        for state, (weight, path, line) in best.items():
            text = path.text
            if line is not None:
                text = text.copy() if text else hashlib.sha256()
                text.update(("\n" if path.text else "").encode() + line.encode("utf-8", "surrogatepass"))
            taken[state] = Path(weight, path.edits + 1, text)
        return taken

    def _insert(self) -> None:
        """Where an inserted turn leads to a state more cheaply than the turns do."""
        for state in (NOTHING, SYSTEM, ASSISTANT, USER):
            if path := self.paths.get(state):
                role = NEXT_ROLE[state]
                target, weight = AFTER[state, role[0]], self._weight(path, INSERT, COSTS[INSERT])
                if target not in self.paths or weight < self.paths[target].weight:
                    self.paths |= self._take({target: (weight, path, f"{role}:")})

    def _settle(self) -> None:
        """Write off the initials that all paths share, and make room for the next edits."""
        low = BITS * self.width
        cheapest = min(p.weight for p in self.paths.values()) >> low
        self.paths = {s: p for s, p in self.paths.items() if (p.weight >> low) <= cheapest + HOPELESS}
        edits = [p.weight & (1 << low) - 1 for p in self.paths.values()]
        differ = 0
        for e in edits:
            differ |= e ^ edits[0]
        shared = min((low - differ.bit_length()) // BITS, *(p.edits for p in self.paths.values())) if len(edits) > 1 else next(iter(self.paths.values())).edits
        if shared:
            self.settled.append(self._initials(edits[0], shared))
        self.width -= shared
        rest = BITS * self.width
        more = max(0, 32 - self.width + max(p.edits for p in self.paths.values()) - shared)
        for path in self.paths.values():
            cost, path.edits = path.weight >> low, path.edits - shared
            path.weight = (cost << rest | path.weight & (1 << rest) - 1) << BITS * more
        self.width += more

    def _initials(self, edits: int, n: int) -> str:
        return "".join(LETTERS[edits >> BITS * (self.width - 1 - i) & 7] for i in range(n))

    def turn(self, role: str, text: str, dropped: bool, truncated: bool) -> None:
        if max(p.edits for p in self.paths.values()) + 4 > self.width:
            self._settle()
        self._insert()
        best: dict = {}
        extra = TRUNCATED if truncated else 0
        for state, path in self.paths.items():
            self._offer(best, state, self._weight(path, DELETE, COSTS[DELETE]), path, None)
            if dropped:
                continue
            if (state, role[:1]) in AFTER:
                self._offer(best, AFTER[state, role[:1]], self._weight(path, KEEP, COSTS[KEEP] + extra), path, f"{role}:{text}")
            new = NEXT_ROLE[state]
            self._offer(best, AFTER[state, new[0]], self._weight(path, REROLE, COSTS[REROLE] + extra), path, f"{new}:{text}")
        self.paths = self._take(best)

    def result(self) -> tuple[int, str, str]:
        """Cost, initials of the edits, and the digest of the repaired turns."""
        if max(p.edits for p in self.paths.values()) + 4 > self.width:
            self._settle()
        self._insert()
        path = min((self.paths[s] for s in (NOTHING, ASSISTANT) if s in self.paths), key=lambda p: p.weight)
        low = BITS * self.width
        audit = "".join(self.settled) + self._initials(path.weight & (1 << low) - 1, path.edits)
        return path.weight >> low, audit, (path.text or hashlib.sha256()).hexdigest()


class Conversation:
    """Faults of one conversation, counted as its turns come by, and its repair."""

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        said = text.strip(WHITE)
        blank, duplicate, truncated = not said, bool(said) and seen, bool(said) and not seen and said[-1] not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        self.repair.turn(role, text, blank or duplicate, truncated)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result())


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its faults, and the cost, edits and digest of its repair.

    ``turns`` has conv_id, turn, role and text; turns without a number come first, and those that
    share one are put in order of role and text. Null roles and texts count as one space, a null
    conv_id as one conversation. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot
    follow each other. A turn is blank, or repeats an earlier one of its conversation, or ends without
    a full stop, exclamation or question mark; the first of these counts. ``expected`` lists the conv_id of
    conversations that may have lost all turns: these get zeros, no edits and the digest of nothing.
    """
    spark = turns.sparkSession
    prepare(spark)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    said = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("seen", F.row_number().over(said) > 1)
    ordered = rows.repartition(partitions(spark), "conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {REPAIRED}"

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, columns = None, [], None
        for batch in batches:
            columns = columns or pa.schema([pa.field("conv_id", batch.schema.field("conv_id").type), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv_id, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Conversation(conv_id)
                current.add(turn, role, text, seen)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), columns, strict=True)], schema=columns)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), columns, strict=True)], schema=columns)

    found = ordered.select("conv_id", "turn", "role", "text", "seen").mapInArrow(repaired, schema)
    if expected is None:
        return found
    ids = expected.select(F.col("conv_id").alias("expected")).distinct()
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    texts = [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return ids.join(found, F.col("expected").eqNullSafe(F.col("conv_id")), "left").select(F.col("expected").alias("conv_id"), *counts, *texts)
