"""Boosted trees against plain loops, and quality scores on documents with held-out labels."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbend.llm import boosting, quality_model
from tests.conftest import tables_dir


def _walk(trees, row):
    total = trees.start
    for column, limit, leaf in zip(trees.column, trees.limit, trees.leaf):
        i = 0
        while i < len(column):
            i = 2 * i + (2 if row[column[i]] > limit[i] else 1)
        total += leaf[i - len(column)]
    return 1 / (1 + np.exp(-total))


def test_flat_trees_equal_walking_each_tree_and_learn_a_rule():
    rng = np.random.default_rng(3)
    rows = np.column_stack([rng.normal(size=3000), rng.integers(0, 4, 3000), np.full(3000, 7.0), rng.exponential(size=3000)])
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] == 2)).astype(float)
    trees = boosting.fit(rows[:2000], labels[:2000])
    found = trees.probability(rows[2000:])
    assert np.allclose(found, [_walk(trees, r) for r in rows[2000:]])
    assert ((found > 0.5) == labels[2000:]).mean() > 0.97


def test_best_split_equals_trying_every_limit():
    rng = np.random.default_rng(5)
    g, w = rng.normal(size=(3, 2, 6)), rng.uniform(1, 3, size=(3, 2, 6))
    w *= w[:, :1].sum(axis=2, keepdims=True) / w.sum(axis=2, keepdims=True)
    g += (g[:, :1].sum(axis=2, keepdims=True) - g.sum(axis=2, keepdims=True)) / 6
    value = lambda a, b: a.sum() ** 2 / (b.sum() + boosting.SMOOTHING)
    for node, (column, last, gain) in enumerate(zip(*boosting.best_splits(g, w))):
        tried = {
            (c, b): value(g[node, c, : b + 1], w[node, c, : b + 1]) + value(g[node, c, b + 1 :], w[node, c, b + 1 :]) - value(g[node, c], w[node, c])
            for c in range(2) for b in range(5)
            if min(w[node, c, : b + 1].sum(), w[node, c, b + 1 :].sum()) >= boosting.LEAST_WEIGHT
        }
        assert gain == pytest.approx(max(0, *tried.values()))
        assert not gain or tried[column, last] == pytest.approx(gain)


@pytest.mark.parametrize("labels,want", [([], 0.5), ([1.0] * 8, 0.9)])
def test_without_two_classes_the_share_is_predicted(labels, want):
    trees = boosting.fit(np.zeros((len(labels), 2)), np.array(labels))
    assert trees.probability(np.ones((3, 2))) == pytest.approx([want] * 3)


def test_odd_rows_and_clashing_columns(spark):
    # Made-up texts: plain sentences are good, shouting is bad.
    texts = [f"the word {i} stands in a plain line" if i % 2 else f"BUY {i} NOW !!! $$$" for i in range(200)]
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (None, "a b", "x"), (3, texts[3], "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = [(i, i % 2) for i in range(200)] + [(3, 1), (7, 0), (9, None), (5000, 1)]
    trees = quality_model.train(frame, spark.createDataFrame(labels, "doc_id long, quality int"))
    scored = quality_model.score_quality(frame, trees).collect()
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == r.doc_id % 2 for r in scored if r.doc_id is not None and r.doc_id < 200)
    assert quality_model.score_quality(frame.limit(0), trees).count() == 0
    untrained = quality_model.train(frame.limit(0), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r.score for r in quality_model.score_quality(frame, untrained).collect()} == {0.5}


def test_held_out_labels_are_predicted(spark):
    folder = tables_dir("sf0.01")
    found = quality_model.document_quality(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = found.join(labels, "doc_id").where("held_out").select("score", "predicted", F.col("quality").alias("y")).collect()
    good, bad = [r.score for r in rows if r.y == 1], [r.score for r in rows if r.y == 0]
    above = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert above > 0.95 and np.mean([r.predicted == r.y for r in rows]) > 0.9
