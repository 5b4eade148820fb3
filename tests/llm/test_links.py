"""Vector links against brute force, and tool calls against worked cases."""

import collections

import numpy as np

from ledgerloom.llm.components import Groups
from ledgerloom.llm.tool_calls import format_tool_calls
from ledgerloom.llm.vector_links import link_vectors


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * (0.02 + 0.15 * (i % 3))).tolist() for i in range(900)]
    rows = [(i, v, i % 2 if i % 50 else None) for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[1], 1) for i in range(40)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None, 1.0], 1), (1004, [], 1), (1005, [1.0, 2.0], 1), (1006, [2.0, 4.0], 1)]
    groups, links = Groups(), collections.Counter()
    fit = [(i, np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for n, (a, x, label) in enumerate(fit):
        for b, y, other in fit[:n]:
            if label == other and len(x) == len(y) and x @ y >= 0.98:
                links.update((a, b))
                groups.join(a, b)
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), list_rows=60, block_rows=40)
    assert {tuple(r) for r in got.collect()} == {(i, links[i], groups.find(i), groups.find(i) == i) for i, _, _ in rows}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_tool_calls(spark):
    # Invented calls: a chain, a circle, broken and unfitting arguments, repeats.
    calls = [
        (1, 5, "c", "b", "find", '{"n":1,"q":"x"}'), (1, 1, "a", None, "find", '{"q":"x","z":{"b":1,"a":2}}'), (1, 3, "b", "a", "find", '{"q":3}'),
        (1, 7, "d", "e", "find", '{"q":"x"}'), (1, 8, "e", "d", "find", '{"q":"x"}'), (2, 1, "f", "gone", "find", "not json"), (2, 2, "g", None, "other", "{}"),
        (2, 3, "h", None, "find", None), (2, 4, "h", None, "find", "{}"), (2, 5, None, None, "find", "{}"),
    ]
    results = [("a", "found"), ("a", "again"), ("zz", "lost"), (None, "x")]
    parameters = [("find", "q", "STRING", True), ("find", "n", "BIGINT", False)]
    got = format_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after_id string, tool string, arguments string"),
        spark.createDataFrame(results, "call_id string, content string"),
        spark.createDataFrame(parameters, "tool string, parameter string, type string, required boolean"),
    )
    rows = {r.call_id: r for r in got.collect()}
    assert {k: r.depth for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "f": 0, "g": 0, "h": 0}
    assert rows["c"].valid and rows["b"].errors == ["parameter q is not STRING"] and rows["a"].errors == ["unknown parameter z"]
    assert rows["d"].errors == ["calls build on one another"] and rows["f"].errors == rows["h"].errors == ["arguments are not a JSON object"] and rows["g"].errors == ["unknown tool"]
    assert rows["a"].message == '{"arguments":{"q":"x","z":{"a":2,"b":1}},"id":"a","result":"again","tool":"find"}'
