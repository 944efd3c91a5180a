"""Learners and the word-count pipelines."""

from __future__ import annotations

import numpy as np
import pytest

from riverbend.ml import knn
from riverbend.plans import wordcount_jobs as wj
from tests.conftest import assert_same, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_word_file_counts(spark, folder):
    d = tables_dir(folder)
    assert_same(wj.file_word_counts_csv(spark, d), wj.FILE_WORD_COUNTS_SQL, d)
    assert_same(wj.file_word_counts_via_changelog(spark, d), wj.FILE_WORD_COUNTS_SQL, d)


def _pairs_compared(queries, rows, k=5):
    tree = knn.LeafTree(rows, len(rows) // 64)
    leaf = tree.first[tree.descend(rows)]
    inside = [rows[leaf == i] for i in range(tree.leaves)]
    counts = np.array([len(r) for r in inside])
    tree.measure(counts, np.stack([r.min(axis=0) for r in inside]), np.stack([r.max(axis=0) for r in inside]), 1 << 14)
    found, total = np.full((len(queries), k), np.inf), 0
    for radius in (None, found):
        row, near = tree.visits(queries, k, None if radius is None else found[:, -1])
        total += counts[near].sum()
        for i, n in zip(row, near):
            found[i] = np.sort([*found[i], *np.linalg.norm(inside[n] - queries[i], axis=1)])[:k]
    everything = np.sort(np.linalg.norm(queries[:, None] - rows, axis=2), axis=1)[:, :k]
    assert np.allclose(found, everything)
    return total


def test_knn_outlier_does_not_widen_the_search():
    rng = np.random.default_rng(8)
    dense, spread = rng.normal(size=(2000, 4)) * 0.01, rng.normal(size=(2000, 4)) * [1, 10, 100, 1000]
    rows, queries = np.concatenate([dense, spread]), np.concatenate([dense[:100], spread[:100]]) + 0.001
    plain = _pairs_compared(queries, rows)
    assert plain < 0.25 * len(queries) * len(rows)
    assert _pairs_compared(queries, np.concatenate([rows, [[1e9, -1e9, 1e9, 1e9]]])) < 1.5 * plain
