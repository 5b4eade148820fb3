"""Conversation repair, benchmark items in documents and k-means, against brute force on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerloom.llm.benchmark_leaks import find_benchmark_items
from ledgerloom.llm.heap_clusters import cluster_vectors
from ledgerloom.llm.turn_repair import Repair, repair_conversations

WHITE = " \t\n\v\f\r"


def cheapest(turns):
    """Every way to edit turns (role, text, dropped, truncated) with up to two inserted ones: the least (cost, edits), and its text."""
    found = []

    def go(at, cost, edits, lines, inserted):
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in lines)):
                found.append((cost, edits, "\n".join(f"{r}:{t}" for r, t in lines)))
        else:
            role, text, dropped, truncated = turns[at]
            go(at + 1, cost + 2, edits + "D", lines, inserted)
            if not dropped:
                go(at + 1, cost + 5 * truncated, edits + "K", [*lines, (role, text)], inserted)
                for new in ("user", "assistant"):
                    go(at + 1, cost + 1 + 5 * truncated, edits + "R", [*lines, (new, text)], inserted)
        if inserted < 2:
            for new in ("user", "assistant"):
                go(at, cost + 5, edits + "I", [*lines, (new, "")], inserted + 1)

    go(0, 0, "", [], 0)
    return min(found)


def test_repair_is_the_cheapest():
    rng = random.Random(5)
    for _ in range(150):  # made-up turns
        turns = [(rng.choice(["system", "user", "assistant", " ", "", "tool"]), rng.choice("abc") + ".", rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(5))]
        repair = Repair()
        for turn in turns:
            repair.turn(*turn)
        cost, edits, text = cheapest(turns)
        assert repair.result() == (cost, edits, hashlib.sha256(text.encode()).hexdigest()), turns


def test_long_repairs_keep_short_numbers():
    rng = random.Random(6)
    turns = [(rng.choice(["system", "user", "assistant"]), f"{i}.", rng.random() < 0.05, rng.random() < 0.05) for i in range(3000)]
    short, whole = Repair(), Repair()
    whole.width = 9000  # all edits stay in the numbers
    for turn in turns:
        short.turn(*turn)
        whole.turn(*turn)
    assert short.width < 500 and not whole.settled
    assert short.result() == whole.result()


def test_conversations(spark):
    # Made-up chats: sound, with a gap, a repeat, a blank turn, no end mark, nulls, and one that is gone.
    rows = [(1, 0, "system", "be brief."), (1, 1, "user", "hi!"), (1, 2, "assistant", "yes?"), (2, 0, "user", "a."), (2, 3, "assistant", "b."), (2, 3, "assistant", "b.")]
    rows += [(3, 0, "user", " \n"), (3, 1, "assistant", "cut"), (4, None, None, None), (None, 1, "user", "x."), (None, 2, "assistant", "y."), (6, None, "user", "q. "), (6, 5, "assistant", "r.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, None)], "conv_id long")
    got = {r[0]: tuple(r[1:8]) for r in repair_conversations(frame.withColumn("seen", frame.turn), ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 1, 2, "KKD"), 3: (0, 1, 0, 1, 0, 4, "DD"), 4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 0, 0, 0, ""), 6: (0, 0, 0, 0, 0, 0, "KK"), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    empty = repair_conversations(frame.limit(0), ids.limit(1)).collect()
    assert [tuple(r)[-2:] for r in empty] == [("", hashlib.sha256(b"").hexdigest())]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("window", [10, 4])
def test_benchmark_items(spark, window):
    rng = random.Random(window)
    items = [(i, " ".join(rng.choices(["Ab", "c1", "É", "d", "ee"], k=rng.randrange(1, 16)))) for i in range(30)] + [(7, "again other words here now and then some more of them"), (31, None), (32, "?!"), (None, "zz yy xx"), (33, "d d d d d d d d d d d")]
    texts = [None, "", "...", "d " * 40, "zz, yy; xx", "zz yy"]
    for _ in range(150):
        parts = rng.choices(["ab c1", "é", "d", "ee d", "zz yy xx", *[t for _, t in items if t]], k=rng.randrange(6))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    docs = [(i if i % 30 else None, t, i) for i, t in enumerate(texts)] + [(1, "ee " * 9, 0), (3, texts[3], 3)]
    windows = {}
    for item, text in items:
        worded = words_of(text)
        n = min(len(worded), window)
        for i in range(len(worded) - n + 1 if n else 0):
            windows.setdefault(tuple(worded[i : i + n]), set()).add(item)
    expected = []
    for doc_id, text, _ in docs:
        worded, hit, named = words_of(text), set(), set()
        for i in range(len(worded)):
            for n in range(1, window + 1):
                if i + n <= len(worded) and (found := windows.get(tuple(worded[i : i + n]))):
                    hit.update(range(i, i + n))
                    named |= found
        named = sorted(str(i) for i in named if i is not None)
        expected.append((doc_id, len(worded), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, key long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(repr, map(tuple, find_benchmark_items(frame, bench, window=window).collect()))) == sorted(map(repr, expected))
    none = find_benchmark_items(frame, bench.limit(0))
    assert none.where("contaminated or n_items > 0").count() == 0 and none.count() == len(docs)
    assert find_benchmark_items(frame.limit(0), bench).collect() == []


def lloyd(rows, k, rounds, salt):
    ids, points = [i for i, _ in rows], [[int(np.floor(256 * np.float64(x))) for x in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (ids[i] is None, hashlib.sha256(f"{salt}{ids[i]}".encode()).hexdigest(), rows[i][1]))
    centroids = [points[i] for i in order[:k]]

    def nearest():
        each = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids] for p in points]
        return [(d.index(min(d)), min(d)) for d in each]

    for _ in range(rounds):
        own = nearest()
        for c in range(len(centroids)):
            mine = [p for p, (o, _) in zip(points, own, strict=True) if o == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return ids, nearest(), centroids


@pytest.mark.parametrize("spread", [0.05, 1.0, 3000.0])
def test_clusters(spark, spread):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(7, 6))
    rows = [(i, np.float32(spread * (centres[i % 7] + rng.normal(size=6) / 3)).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)] + [(5, rows[5][1]), (None, rows[9][1])]
    broken = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, []), (906, [1e9] * 6)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows + broken], "vec_id long, embedding array<float>, cluster int")
    got = cluster_vectors(frame, k=9, rounds=4, dimensions=6, salt="t:").collect()
    ids, own, centroids = lloyd(rows, 9, 4, "t:")
    inertia = [sum(d for o, d in own if o == c) for c in range(9)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in zip(ids, own, strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert len(cluster_vectors(frame.where("vec_id < 3"), k=9, dimensions=6).collect()) == 3
    assert cluster_vectors(frame.limit(0), dimensions=6).collect() == []
