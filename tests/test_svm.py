"""Training checks for the blocked dual coordinate ascent SVM."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbend.ml.svm import LinearSvm, LinearSvmModel, draw_index
from riverbend.plans import vector_jobs as vj
from tests.conftest import tables_dir


def _toy(spark, bias: bool):
    # Class -1 at (+-1, 1), class +1 at (+-1, 2); optionally a constant third feature.
    pts = [(1, -1.0, [1.0, 1.0]), (2, -1.0, [-1.0, 1.0]), (3, 1.0, [1.0, 2.0]), (4, 1.0, [-1.0, 2.0])]
    rows = [(i, y, x + [1.0] if bias else x) for i, y, x in pts]
    return spark.createDataFrame(rows, "id long, y double, features array<double>")


def test_weights_equal_scaled_dual_sum(spark):
    df = _toy(spark, bias=True)
    lam = 0.05
    model = LinearSvm(blocks=2, iterations=5, local_iterations=3, regularization=lam, stepsize=1.0, seed=7).fit(df)
    duals = {r.id: r.alpha for r in model.duals.collect()}
    pts = {r.id: (r.y, np.array(r.features)) for r in df.collect()}
    w = sum(duals[i] * y * x for i, (y, x) in pts.items()) / (lam * len(pts))
    assert np.allclose(w, model.weights)
    assert all(0.0 <= a <= 1.0 for a in duals.values())


def test_toy_problem_with_bias_reaches_optimum(spark):
    df = _toy(spark, bias=True)
    model = LinearSvm(blocks=1, iterations=400, local_iterations=8, regularization=1 / 32, stepsize=1.0, seed=3).fit(df)
    assert np.allclose(model.weights, [0.0, 2.0, -3.0], atol=0.05)
    preds = model.transform(df).select("y", "prediction").collect()
    assert all(r.y == r.prediction for r in preds)


def test_first_round_closed_form(spark):
    d = tables_dir("sf0.001")
    out = vj.first_round_updates(spark, d, k=4).collect()
    valid, _ = vj.valid_rows(spark, d)
    train = {r.vec_id: r for r in valid.where(F.col("split") == "train").collect()}
    n = len(train)
    assert len(out) == 4
    for r in out:
        x = np.array(train[r.drawn_id].features)
        y = 1.0 if train[r.drawn_id].label > 0 else -1.0
        nx = float(x @ x)
        alpha = 1.0 if nx == 0 else min(1.0, n / nx)
        assert r.alpha == pytest.approx(alpha)
        assert np.allclose(r.delta, alpha * y * x / n)


def test_draws_stay_in_range():
    for size in (1, 2, 7, 1000):
        seen = {draw_index(42, b, t, h, size) for b in range(3) for t in range(20) for h in range(10)}
        assert seen <= set(range(size))
        assert len(seen) == min(size, len(seen))


def test_rejects_bad_input(spark):
    df = _toy(spark, bias=False)
    with pytest.raises(ValueError):
        LinearSvm(regularization=0.0).fit(df)
    with pytest.raises(ValueError):
        LinearSvm().fit(df.where(F.col("id") < 0))
    with pytest.raises(Exception):
        mixed = df.unionByName(spark.createDataFrame([(9, 1.0, [1.0])], df.schema))
        LinearSvm().fit(mixed)
    with pytest.raises(ValueError):
        LinearSvmModel(None)


def test_threshold_and_nan_scores(spark):
    df = spark.createDataFrame([(1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, [float("nan"), 0.0])], "id long, features array<double>")
    got = {r.id: r.prediction for r in LinearSvmModel([1.0, 1.0], threshold=0.0).transform(df).collect()}
    assert got == {1: 1.0, 2: -1.0, 3: -1.0}


def test_objective_close_to_linear_svc(spark):
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    from riverbend.ml.svm import objective

    d = tables_dir("sf0.001")
    valid, _ = vj.valid_rows(spark, d)
    train = valid.where(F.col("split") == "train").select(
        F.col("vec_id").alias("id"), F.when(F.col("label") > 0, 1.0).otherwise(-1.0).alias("y"), "features"
    )
    lam = 0.1
    ours = LinearSvm(blocks=4, iterations=60, local_iterations=30, regularization=lam, seed=1).fit(train)
    svc = LinearSVC(fitIntercept=False, standardization=False, regParam=lam, maxIter=200).fit(
        train.select(((F.col("y") + 1) / 2).alias("label"), array_to_vector("features").alias("features"))
    )
    ours_obj = objective(train, ours.weights, lam).first().objective
    ref_obj = objective(train, list(svc.coefficients), lam).first().objective
    zero_obj = objective(train, [0.0] * len(ours.weights), lam).first().objective
    # Dual ascent improves on zero and comes within a modest gap of the converged solver.
    assert ours_obj < zero_obj
    assert ours_obj <= ref_obj * 1.5 + 1e-6


def test_dual_table_path_equals_driver_path(spark, monkeypatch):
    # Above a draw-count limit the duals live in a Spark table instead of the task closure.
    from riverbend.ml import svm as svm_mod

    df = _toy(spark, bias=True)
    args = dict(blocks=2, iterations=12, local_iterations=3, regularization=0.05, stepsize=1.0, seed=11)
    small = LinearSvm(**args).fit(df)
    monkeypatch.setattr(svm_mod, "DRIVER_DUALS", 0)
    monkeypatch.setattr(svm_mod, "CHECKPOINT_EVERY", 5)
    large = LinearSvm(**args).fit(df)
    assert np.allclose(small.weights, large.weights)
    a = {r.id: r.alpha for r in small.duals.collect()}
    b = {r.id: r.alpha for r in large.duals.collect()}
    assert a.keys() == b.keys() and all(abs(a[i] - b[i]) < 1e-12 for i in a)


def test_barrier_stage_equals_round_by_round(spark):
    d = tables_dir("sf0.001")
    valid, _ = vj.valid_rows(spark, d)
    train = valid.where(F.col("split") == "train").select(
        F.col("vec_id").alias("id"), F.when(F.col("label") > 0, 1.0).otherwise(-1.0).alias("y"), "features"
    )
    args = dict(blocks=3, iterations=15, local_iterations=4, regularization=0.01, stepsize=1.0, seed=5)
    one_job = LinearSvm(barrier=True, **args).fit(train)
    per_round = LinearSvm(**args).fit(train)
    assert np.allclose(one_job.weights, per_round.weights, rtol=1e-9, atol=1e-12)
    a = {r.id: r.alpha for r in one_job.duals.collect()}
    b = {r.id: r.alpha for r in per_round.duals.collect()}
    assert a.keys() == b.keys() and all(abs(a[i] - b[i]) < 1e-9 for i in a)
