"""Co-training on Spark against the same sums in one place, and its odd inputs. All texts are made up."""

import numpy as np

from ledgerloom.llm.common import prepare
from ledgerloom.llm.cotraining import both_views, chance, content_words, pull, score_documents, taught, write_features

SCHEMA = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


def _docs(spark, n, parts=5):
    rng = np.random.default_rng(7)
    texts = [" ".join(rng.choice(["tree", "river", "stone", "cloud", "lamp", "chair"], 30)) + "!" * (i % 7) for i in range(n)]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)], SCHEMA).repartition(parts)


def test_sums_cover_every_sure_document(spark):
    prepare(spark)
    docs = _docs(spark, 300)
    names = docs.limit(5).selectExpr("'tree stone lamp' AS text").limit(1).toArrow().combine_chunks().to_batches()[0]
    words = np.unique(content_words(names)[1])
    features = write_features(docs, words)
    sides = both_views(features.toArrow(), len(words))
    rng = np.random.default_rng(1)
    teachers, students = ([rng.normal(size=side.shape[1], scale=5) for side in sides] for _ in range(2))
    for i, (slope, curve, n) in enumerate(taught(features, len(words), teachers, students, sure=0.6, slots=3)):
        says = chance(sides[1 - i] @ teachers[1 - i])
        sure = np.abs(says - 0.5) > 0.1
        expected = pull(sides[i][sure], says[sure] > 0.5, students[i])
        assert n == sure.sum() > 0
        np.testing.assert_allclose(slope, expected[0], atol=1e-9)
        np.testing.assert_allclose(curve, expected[1], atol=1e-9)


def test_every_row_is_scored_once(spark):
    docs = _docs(spark, 60).unionByName(spark.createDataFrame([(None, "no number", None, None), (3, None, "en", ""), (3, None, "en", "")], SCHEMA))
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)] + [(None, 1, 0), (5, None, None), (3, 1, 0), (3, 0, 0), (999, 1, 1)], LABELS)
    rows = score_documents(docs.selectExpr("*", "1 AS held", "2 AS good", "3 AS words"), labels).collect()
    assert len(rows) == 63 and sum(r.doc_id == 3 for r in rows) == 3 and all(0 <= r.score <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    docs, labels = _docs(spark, 5), spark.createDataFrame([(0, 1, 0), (1, 1, 0)], LABELS)
    assert all(r.kept for r in score_documents(docs, labels).collect())
    assert score_documents(docs.limit(0), labels).collect() == []
