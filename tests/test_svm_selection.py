"""SVMs trained to a proven accuracy, against an independent solver and plain counting."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riverbend.ml import svm_selection
from riverbend.plans import vector_jobs as vj


def _objective(w, x, y, penalty):
    return penalty / 2 * (w**2).sum() + np.maximum(0, 1 - y * (x @ w)).mean()


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.normal(size=(600, 3)), np.ones(600)])
    y = np.where(x @ [1.0, -0.5, 0.0, 0.3] + rng.normal(size=600) * 0.8 > 0, 1.0, -1.0)
    data = [(a.tolist(), float(b), i % 5) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(data, "x array<double>, y double, fold int").repartition(3).persist()


def test_objective_equals_that_of_an_independent_solver(rows):
    x, y, frame = rows
    tried = [(1.0, -1), (0.01, 2)]
    found = svm_selection.fit_models(frame, [p for p, _ in tried], [o for _, o in tried])
    for (penalty, left_out), w in zip(tried, found):
        used = np.arange(len(y)) % 5 != left_out
        train = frame.where(F.col("fold") != left_out).select(array_to_vector("x").alias("features"), (F.col("y") > 0).cast("double").alias("label"))
        other = LinearSVC(fitIntercept=False, standardization=False, regParam=penalty, maxIter=60, tol=1e-7).fit(train).coefficients.toArray()
        mine, theirs = (_objective(v, x[used], y[used], penalty) for v in (w, other))
        assert mine <= theirs * 1.001


def test_a_model_without_rows_and_wrong_input(spark, rows):
    _, _, frame = rows
    found = svm_selection.fit_models(frame.where("fold = 1"), [0.1, 0.1], [1, -1])
    assert not found[0].any() and found[1].any()
    with pytest.raises(ValueError, match="empty"):
        svm_selection.fit_models(frame.limit(0), [1.0], [-1])
    with pytest.raises(ValueError, match="positive"):
        svm_selection.fit_models(frame, [0.0], [-1])


def test_regularization_is_chosen_by_cross_validation(spark, small):
    found = vj.svm_regularization_choice(spark, small).collect()
    valid, _ = vj.valid_rows(spark, small)
    data = valid.select("vec_id", "split", "label", "features").toPandas()
    x, y = np.array(data["features"].tolist()), np.where(data["label"] > 0, 1.0, -1.0)
    train = (data["split"] == "train").to_numpy()
    x = np.column_stack([(x - x[train].mean(axis=0)) / x[train].std(axis=0), np.ones(len(x))])
    fold = data["vec_id"].to_numpy() % 5

    def wrong(penalty, used, judged):
        # Plain subgradient steps with averaging; close to the minimum, not exact.
        w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
        for t in range(1, 2001):
            active = used & (y * (x @ w) < 1)
            w = w - (penalty * w - (y[active, None] * x[active]).sum(axis=0) / used.sum()) / (penalty * (t + 100))
            mean += (w - mean) * 2 / (t + 1)
        return int(((x[judged] @ mean > 0) != (y[judged] > 0)).sum())

    assert [r.regularization for r in found] == [1.0, 0.1, 0.01, 0.001]
    for r in found[:3]:
        assert (r.train_rows, r.test_rows) == (train.sum(), (data["split"] == "test").sum())
        assert abs(r.cv_errors - sum(wrong(r.regularization, train & (fold != k), train & (fold == k)) for k in range(5))) <= 0.02 * r.train_rows
        assert abs(r.test_errors - wrong(r.regularization, train, ~train)) <= max(1, 0.02 * r.test_rows)
    assert [r.chosen for r in found].count(True) == 1
    best = next(r for r in found if r.chosen)
    assert all((best.cv_errors, -best.regularization) <= (r.cv_errors, -r.regularization) for r in found)
