"""Linear SVMs trained to a proven accuracy, many at once, and the choice of their regularization.

A fit minimizes ``penalty / 2 * |w|^2`` plus the mean hinge loss. The loss is convex, so its slope
at any weights gives a plane below it. Each pass over the rows adds a few planes per model, taken
between the best weights so far and those that are best for the planes. The planes' minimum is a
lower bound of the true one, so training stops when the best weights so far are provably within
``tolerance`` of it.

All models share the passes, whatever their penalty and whichever fold they leave out. A pass
sends one small sum per model and feature to the cluster's driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.session import job_dir

TOLERANCE = 5e-4
MAX_PASSES = 2000
# Where each pass looks, as shares of the way from the best weights to the planes' minimum.
_TRIED = np.array([1.0, 0.5, 0.2, 0.05])
_MASTER_STEPS = 20_000


def lowest_point(slopes: np.ndarray, levels: np.ndarray, penalties: np.ndarray, shares: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
    """Shares of the planes that support the minimum of ``penalty / 2 * |w|^2 + max(slope . w + level)``.

    ``slopes`` is ``(model, plane, feature)``. Weight is moved from the least to the most useful
    plane of each model, starting from ``shares``, until no more than ``tolerance`` can be gained.
    """
    model, shares = np.arange(len(penalties)), shares.copy()
    for _ in range(_MASTER_STEPS):
        mean = np.einsum("mk,mkd->md", shares, slopes)
        gain = levels - np.einsum("mkd,md->mk", slopes, mean) / penalties[:, None]
        most, least = gain.argmax(axis=1), np.where(shares > 0, gain, np.inf).argmin(axis=1)
        if (gain[model, most] - (shares * gain).sum(axis=1) <= tolerance).all():
            break
        apart = ((slopes[model, most] - slopes[model, least]) ** 2).sum(axis=1) / penalties
        step = (gain[model, most] - gain[model, least]) / np.maximum(apart, 1e-300)
        step = np.where(most == least, 0, np.clip(step, 0, shares[model, least]))
        shares[model, most] += step
        shares[model, least] -= step
    return shares


def summed_over_rows(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure(x, y, fold)``, an array of ``size`` numbers, over all batches of ``rows``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += measure(np.stack(batch["x"].to_numpy()), batch["y"].to_numpy(), batch["fold"].to_numpy()).ravel()
        yield pd.DataFrame({"place": np.arange(size), "value": total})

    total = np.zeros(size)
    for place, value in rows.select("x", "y", "fold").mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total


def fit_models(rows: DataFrame, penalties: list[float], left_out: list[int], tolerance: float = TOLERANCE) -> np.ndarray:
    """Weights of one model per penalty, each without the rows of one fold (-1: with all rows).

    ``rows`` holds ``x`` (equally long arrays), ``y`` (+1 or -1) and ``fold``, and is read once per
    pass, so it should be stored. A model without any rows has zero weights.
    """
    if min(penalties) <= 0:
        raise ValueError("regularization must be positive")
    first = rows.select(F.size("x")).first()
    if first is None:
        raise ValueError("cannot train on an empty data set")
    d, models, penalty, out = first[0], len(penalties), np.array(penalties, float), np.array(left_out)
    sizes = {row[0]: row[1] for row in rows.groupBy("fold").count().collect()}
    n = np.array([max(1, sum(c for fold, c in sizes.items() if fold != o)) for o in left_out], float)

    def plane_parts(points: np.ndarray):
        weights, others = points.reshape(-1, d).T, np.tile(out, len(points))

        def measure(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
            short = 1 - y[:, None] * (x @ weights)
            active = (short > 0) & (fold[:, None] != others)
            return np.column_stack([(active * y[:, None]).T @ x, active.sum(axis=0), (short * active).sum(axis=0)])

        return measure

    best, lowest, target = np.zeros((models, d)), np.full(models, np.inf), np.zeros((models, d))
    slopes, levels, shares = np.zeros((models, 1, d)), np.zeros((models, 1)), np.ones((models, 1))
    for _ in range(MAX_PASSES):
        points = best + _TRIED[:, None, None] * (target - best)
        found = summed_over_rows(rows, plane_parts(points), points.size // d * (d + 2)).reshape(len(points), models, d + 2) / n[:, None]
        for weights, parts in zip(points, found):
            value = parts[:, -1] + penalty / 2 * (weights**2).sum(axis=1)
            best = np.where((value < lowest)[:, None], weights, best)
            lowest = np.minimum(value, lowest)
        slopes = np.concatenate([slopes, -found[:, :, :d].swapaxes(0, 1)], axis=1)
        levels, shares = np.column_stack([levels, found[:, :, d].T]), np.column_stack([shares, np.zeros((models, len(points)))])
        shares = lowest_point(slopes, levels, penalty, shares, lowest * tolerance / 5)
        mean = np.einsum("mk,mkd->md", shares, slopes)
        bound = (shares * levels).sum(axis=1) - (mean**2).sum(axis=1) / 2 / penalty
        if (lowest - bound <= tolerance * lowest).all():
            return best
        target = -mean / penalty[:, None]
    raise RuntimeError(f"the SVM has not converged after {MAX_PASSES} passes")


def standardized(rows: DataFrame, train: DataFrame, d: int, features: str = "features") -> DataFrame:
    """Add ``x``: features by mean and population deviation of ``train``, constant ones as 0, and a last 1."""
    at = [F.col(features)[i] for i in range(d)]
    stats = train.agg(*[F.avg(a) for a in at], *[F.stddev_pop(a) for a in at]).first()
    scaled = [(a - m) / s if s else F.lit(0.0) for a, m, s in zip(at, stats[:d], stats[d:])]
    return rows.withColumn("x", F.array(*scaled, F.lit(1.0)))


def select_regularization(rows: DataFrame, d: int, penalties: list[float], folds: int = 5) -> DataFrame:
    """Cross-validated errors per penalty, errors on the test rows, and the penalty to choose.

    ``rows`` holds ``id, split`` ('train' or 'test'), ``y`` and ``features`` of length ``d``. Training rows fall
    into folds by their id. The smallest number of cross-validation errors wins, then the larger penalty.
    """
    spark, path = rows.sparkSession, job_dir(rows.sparkSession, "svm-selection")
    # Test rows have a fold of their own that no training row has.
    fold = F.when(F.col("split") == "train", F.pmod("id", F.lit(folds))).otherwise(folds).cast("int")
    scaled = standardized(rows.where("split IN ('train', 'test')"), rows.where("split = 'train'"), d)
    scaled.select("x", "y", fold.alias("fold")).write.parquet(path)
    stored = spark.read.schema("x array<double>, y double, fold int").parquet(path)
    tried = [(p, left_out) for p in penalties for left_out in [*range(folds), -1]]
    weights = fit_models(stored.where(F.col("fold") < folds), [p for p, _ in tried], [o for _, o in tried])
    judged = np.array([folds if left_out < 0 else left_out for _, left_out in tried])

    def errors(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        wrong = ((x @ weights.T > 0) != (y > 0)[:, None]) & (fold[:, None] == judged)
        return np.concatenate([wrong.sum(axis=0), [(fold < folds).sum(), (fold == folds).sum()]])

    *wrong, train_rows, test_rows = summed_over_rows(stored, errors, len(tried) + 2).astype(int).tolist()
    per_penalty = np.array(wrong).reshape(len(penalties), folds + 1)
    cv_errors, test_errors = per_penalty[:, :folds].sum(axis=1).tolist(), per_penalty[:, folds].tolist()
    chosen = min(range(len(penalties)), key=lambda i: (cv_errors[i], -penalties[i]))
    found = [(float(p), train_rows, cv_errors[i], test_rows, test_errors[i], i == chosen) for i, p in enumerate(penalties)]
    return spark.createDataFrame(found, "regularization double, train_rows long, cv_errors long, test_rows long, test_errors long, chosen boolean")
