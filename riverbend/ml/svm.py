"""Soft-margin linear SVM trained by distributed dual coordinate ascent (CoCoA).

Training rows are spread over K blocks. Every round, each block takes private copies of
the weights ``w`` and of its rows' dual variables, draws H of its rows uniformly with
replacement and, for each draw ``(x, y)`` with duals ``alpha``:

    g = lambda * n * (y * (w . x) - 1)
    unless g == 0:  alpha' = clip(alpha - g / (x . x), 0, 1)   (1 for a zero x)
                    w     += (alpha' - alpha) * y * x / (lambda * n)

The stored duals and the global ``w`` then gain ``stepsize / K`` times each block's change.
There is no intercept and no convergence test; after every round
``w = sum(alpha_i * y_i * x_i) / (lambda * n)``.

How it runs on Spark:

* rows are ranked by id into blocks with a distributed prefix count (no driver collect);
* draws depend only on ``(seed, block, round, step)``, never on ``w``, so all K*T*H draws are
  generated up front, joined to their rows in one pass over the training data, and
  checkpointed: later rounds touch only drawn rows, whatever the size of the data;
* each round is one pass over the round's draws, already partitioned by block, running the
  per-block solver in ``mapInPandas`` with ``w`` shipped in the closure; optionally (when the
  block partitions fit in the task slots and executors are fixed) all rounds run in one
  barrier stage where tasks ``allGather`` their weight changes and duals stay in task memory; the per-block changes (K rows of at most H duals and
  one weight vector each) return to the driver, and the dual values live in a Spark table
  whose lineage is cut every few rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbend.functions.vectors import above, all_finite_numbers, dot
from riverbend.operators.vectors import assign_blocks
from riverbend.session import parallelism

# Draw generator: arithmetic modulo the prime 2^31 - 1 with multiplier 48271, mixed by a
# squaring step. Every product stays below 2^62, so it never overflows a signed long and
# SQL engines can repeat it exactly.
DRAW_MODULUS = 2147483647
DRAW_MULTIPLIER = 48271

# Largest number of draws joined to the training rows through a broadcast.
BROADCAST_DRAWS = 2_000_000

# Rounds between lineage cuts of the dual table.
CHECKPOINT_EVERY = 10

# Up to this many draws in total, the dual values of drawn rows are kept by the driver and
# shipped with each round's task closure; above it they stay in a Spark table joined per round.
DRIVER_DUALS = 1_000_000


def draw_index(seed: int, block: int, rnd: int, step: int, size: int) -> int:
    """Python form of :func:`draw_index_col`: index of the row drawn at one step."""
    x = seed % DRAW_MODULUS
    for v in (block, rnd, step):
        x = (x * DRAW_MULTIPLIER + v + 1) % DRAW_MODULUS
        x = (x * x + 7) % DRAW_MODULUS
    return x % size


def draw_index_col(seed: int, block: Column, rnd: Column, step: Column, size: Column) -> Column:
    """Index (0-based, inside the block) of the row drawn at ``(block, round, step)``."""
    x = F.lit(seed % DRAW_MODULUS).cast("long")
    for v in (block, rnd, step):
        x = F.pmod(x * DRAW_MULTIPLIER + v.cast("long") + 1, F.lit(DRAW_MODULUS))
        x = F.pmod(x * x + 7, F.lit(DRAW_MODULUS))
    return F.pmod(x, size.cast("long"))


ROUND_SCHEMA = T.StructType(
    [
        T.StructField("block_id", T.IntegerType()),
        T.StructField("ids", T.ArrayType(T.LongType())),
        T.StructField("dalphas", T.ArrayType(T.DoubleType())),
        T.StructField("dw", T.ArrayType(T.DoubleType())),
    ]
)


def _local_solver(w: np.ndarray, lam_n: float, known: dict[int, float] | None = None):
    """Per-block solver run inside ``applyInPandas``: H sequential coordinate steps.

    Starting duals come from the ``alpha`` column, or from ``known`` (absent ids are 0).
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step", kind="stable")
        w_loc = w.copy()
        start: dict[int, float] = {}
        alpha: dict[int, float] = {}
        starts = pdf["alpha"] if "alpha" in pdf else [None] * len(pdf)
        for row_id, y, x, a0 in zip(pdf["id"], pdf["y"], pdf["x"], starts):
            row_id = int(row_id)
            if row_id not in alpha:
                a0 = known.get(row_id, 0.0) if known is not None else float(a0)
                start[row_id] = float(a0)
                alpha[row_id] = float(a0)
            xv = np.asarray(x, dtype=float)
            a = alpha[row_id]
            g = lam_n * (y * float(xv @ w_loc) - 1.0)
            if g != 0.0:
                nx = float(xv @ xv)
                a_new = 1.0 if nx == 0.0 else min(max(a - g / nx, 0.0), 1.0)
                w_loc += (a_new - a) * y * xv / lam_n
                alpha[row_id] = a_new
        ids = list(alpha)
        return pd.DataFrame(
            {
                "block_id": [int(pdf["block_id"].iloc[0])],
                "ids": [ids],
                "dalphas": [[alpha[i] - start[i] for i in ids]],
                "dw": [list(w_loc - w)],
            }
        )

    return solve


def _barrier_rounds(w0: np.ndarray, lam_n: float, scale: float, rounds: int):
    """All rounds inside one barrier stage: blocks exchange weight changes with ``allGather``.

    Every task holds whole blocks (the draws are partitioned by block) and the duals of its
    rows, so only one weight vector per task crosses the network per round. Each task ends
    with the same weights; task 0 emits them, every task emits its rows' duals.
    """

    def run(rows):
        import json

        from pyspark import BarrierTaskContext

        ctx = BarrierTaskContext.get()
        by_round: dict[int, dict[int, list]] = {}
        for r in rows:
            by_round.setdefault(r["round"], {}).setdefault(r["block_id"], []).append(r)
        w = w0.copy()
        alpha: dict[int, float] = {}
        for t in range(rounds):
            local = np.zeros_like(w)
            for block, draws in by_round.get(t, {}).items():
                pdf = pd.DataFrame({
                    "block_id": [block] * len(draws),
                    "step": [d["step"] for d in draws],
                    "id": [d["id"] for d in draws],
                    "y": [d["y"] for d in draws],
                    "x": [d["x"] for d in draws],
                })
                out = _local_solver(w, lam_n, alpha)(pdf)
                for i, a in zip(out["ids"].iloc[0], out["dalphas"].iloc[0]):
                    alpha[int(i)] = alpha.get(int(i), 0.0) + scale * float(a)
                local += np.asarray(out["dw"].iloc[0], dtype=float)
            gathered = ctx.allGather(json.dumps(local.tolist()))
            w = w + scale * np.sum([np.asarray(json.loads(g), dtype=float) for g in gathered], axis=0)
        if ctx.partitionId() == 0:
            yield ("w", -1, 0.0, [float(v) for v in w])
        for i, a in alpha.items():
            yield ("a", int(i), float(a), None)

    return run


class LinearSvmModel(Model):
    """Weights of a trained linear SVM; scores rows and classifies them against a threshold."""

    def __init__(self, weights, threshold: float = 0.0, output_decision: bool = False,
                 features_col: str = "features", duals: DataFrame | None = None, n: int | None = None):
        super().__init__()
        if weights is None:
            raise ValueError("the model has no weights: train it first")
        self.weights = [float(v) for v in weights]
        self.threshold = float(threshold)
        self.output_decision = output_decision
        self.features_col = features_col
        self.duals = duals
        self.n = n

    def weight_row(self, spark: SparkSession) -> DataFrame:
        """The weights as a one-row DataFrame (``w``), the side input every scoring task reads."""
        return spark.createDataFrame([(self.weights,)], "w array<double>")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``score`` (w . x, not divided by the norm of w) and ``prediction`` (+1/-1)."""
        joined = dataset.crossJoin(F.broadcast(self.weight_row(dataset.sparkSession)))
        scored = joined.withColumn("score", dot(self.features_col, "w")).drop("w")
        if self.output_decision:
            return scored.withColumn("prediction", F.col("score"))
        return scored.withColumn("prediction", above("score", self.threshold))


class LinearSvm(Estimator):
    """Soft-margin linear SVM with hinge loss, trained by blocked dual coordinate ascent.

    Input rows carry a unique ``id_col``, a label ``label_col`` of exactly +1.0 or -1.0 and a
    finite feature array. ``fit(df, {...})`` overrides take precedence over the settings given
    to the constructor. ``barrier=True`` runs all rounds in one barrier stage where the block
    partitions fit in the task slots; each ``allGather`` costs about as much as a small job
    (0.65-0.9 s against about 0.2 s per round job on local[8]), so one job per round is the default.
    """

    def __init__(self, blocks: int | None = None, iterations: int = 10, local_iterations: int = 10,
                 regularization: float = 1.0, stepsize: float = 1.0, seed: int | None = None,
                 threshold: float = 0.0, output_decision: bool = False,
                 id_col: str = "id", label_col: str = "y", features_col: str = "features",
                 barrier: bool = False):
        super().__init__()
        self.settings = dict(blocks=blocks, iterations=iterations, local_iterations=local_iterations,
                             regularization=regularization, stepsize=stepsize, seed=seed, threshold=threshold,
                             output_decision=output_decision, id_col=id_col, label_col=label_col,
                             features_col=features_col, barrier=barrier)

    def fit(self, dataset: DataFrame, params: dict | None = None) -> LinearSvmModel:
        return self._fit_with(dataset, **(params or {}))

    def _fit(self, dataset: DataFrame) -> LinearSvmModel:
        return self._fit_with(dataset)

    # -- training ------------------------------------------------------------------------

    def _settings(self, overrides: dict) -> dict:
        s = {**self.settings, **overrides}
        if s["regularization"] is None or s["regularization"] <= 0:
            raise ValueError("regularization must be positive")
        if s["seed"] is None:
            s["seed"] = int(np.random.SeedSequence().entropy % DRAW_MODULUS)
        return s

    def _prepare(self, dataset: DataFrame, s: dict) -> tuple[DataFrame, int, int]:
        rows = dataset.select(
            F.col(s["id_col"]).cast("long").alias("id"),
            F.col(s["label_col"]).cast("double").alias("y"),
            F.col(s["features_col"]).alias("x"),
        )
        # One aggregation checks sizes, labels and features together: a single pass over the data.
        stats = rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.size("x")).alias("lo"),
            F.max(F.size("x")).alias("hi"),
            F.count(F.when(F.col("y").isNull() | ~F.col("y").isin(1.0, -1.0), 1)).alias("bad_labels"),
            F.count(F.when(F.col("x").isNull() | ~all_finite_numbers("x"), 1)).alias("bad_features"),
        ).first()
        if stats["n"] == 0:
            raise ValueError("cannot train on an empty data set")
        if stats["bad_features"]:
            raise ValueError(f"{stats['bad_features']} rows have missing, null or NaN features")
        if stats["lo"] != stats["hi"]:
            raise ValueError(f"feature vectors differ in size: {stats['lo']} and {stats['hi']}")
        if stats["bad_labels"]:
            raise ValueError(f"{stats['bad_labels']} rows have a label other than +1.0 or -1.0")
        return rows, int(stats["n"]), int(stats["lo"])

    def _draws(self, spark: SparkSession, n: int, k: int, rounds: int, local: int, seed: int) -> DataFrame:
        per_block = rounds * local
        ids = spark.range(k * per_block)
        block = F.floor(F.col("id") / per_block).cast("int")
        rnd = (F.floor(F.col("id") / local) % rounds).cast("int")
        step = (F.col("id") % local).cast("int")
        size = F.floor(F.lit(n) / k) + F.when(block < (n % k), 1).otherwise(0)
        draws = ids.select(block.alias("block_id"), rnd.alias("round"), step.alias("step"), size.alias("size"))
        draws = draws.where(F.col("size") > 0)
        return draws.withColumn(
            "idx", draw_index_col(seed, F.col("block_id"), F.col("round"), F.col("step"), F.col("size")).cast("int")
        ).drop("size")

    def _drawn_rows(self, rows: DataFrame, n: int, s: dict) -> tuple[DataFrame, int]:
        spark = rows.sparkSession
        k = int(s["blocks"] or parallelism(spark))
        draws = self._draws(spark, n, k, int(s["iterations"]), int(s["local_iterations"]), int(s["seed"]))
        blocked = assign_blocks(rows, k, "id")
        n_draws = k * int(s["iterations"]) * int(s["local_iterations"])
        side = F.broadcast(draws) if n_draws <= BROADCAST_DRAWS else draws
        drawn = blocked.join(side, ["block_id", "idx"]).select("round", "block_id", "step", "id", "y", "x")
        # Hash-partitioned by block before the lineage cut: the checkpoint keeps that
        # partitioning, so grouping a round by block needs no further shuffle.
        # Blocks are spread over as many tasks as can run at once.
        parts = min(k, parallelism(spark))
        # Kept in memory as well: every round reads it again.
        return drawn.repartition(parts, "block_id").checkpoint(eager=True).persist(), k

    @staticmethod
    def _run_round(drawn_t: DataFrame, alphas: DataFrame | None, w: np.ndarray, lam_n: float,
                   known: dict[int, float] | None = None) -> DataFrame:
        if known is not None or alphas is None:
            # Draws are hash-partitioned by block, so every block is whole inside one
            # partition: a per-partition map runs the blocks with no shuffle at all.
            solve = _local_solver(w, lam_n, known if known is not None else {})

            def per_partition(batches):
                parts = [b for b in batches if len(b)]
                if not parts:
                    return
                pdf = pd.concat(parts, ignore_index=True)
                for _, block in pdf.groupby("block_id", sort=False):
                    yield solve(block)

            return drawn_t.mapInPandas(per_partition, ROUND_SCHEMA)
        rin = drawn_t.join(alphas, "id", "left").fillna({"alpha": 0.0})
        return rin.groupBy("block_id").applyInPandas(_local_solver(w, lam_n), ROUND_SCHEMA)

    def _fit_with(self, dataset: DataFrame, **overrides) -> LinearSvmModel:
        s = self._settings(overrides)
        rows, n, d = self._prepare(dataset, s)
        drawn, k = self._drawn_rows(rows, n, s)
        lam_n = float(s["regularization"]) * n
        scale = float(s["stepsize"]) / k
        w = np.zeros(d)
        alphas: DataFrame | None = None
        spark = rows.sparkSession
        n_draws = k * int(s["iterations"]) * int(s["local_iterations"])
        if s["barrier"] and self._barrier_ok(spark, drawn):
            w, duals = self._fit_barrier(drawn, d, lam_n, scale, int(s["iterations"]))
            duals = rows.select("id").join(duals, "id", "left").fillna({"alpha": 0.0})
            return LinearSvmModel(w, s["threshold"], s["output_decision"], s["features_col"], duals=duals, n=n)
        known: dict[int, float] | None = {} if n_draws <= DRIVER_DUALS else None
        for t in range(int(s["iterations"])):
            # One row per block: at most K rows of H ids each, bounded by the settings.
            round_in = drawn.where(F.col("round") == t)
            changes = self._run_round(round_in, alphas, w, lam_n, known).collect()
            if not changes:
                continue
            w = w + scale * np.sum([np.asarray(r["dw"], dtype=float) for r in changes], axis=0)
            updates = [(int(i), float(a) * scale) for r in changes for i, a in zip(r["ids"], r["dalphas"])]
            if known is not None:
                for i, a in updates:
                    known[i] = known.get(i, 0.0) + a
                continue
            delta = spark.createDataFrame(updates, "id bigint, alpha double")
            merged = delta if alphas is None else alphas.unionByName(delta)
            alphas = merged.groupBy("id").agg(F.sum("alpha").alias("alpha"))
            if (t + 1) % CHECKPOINT_EVERY == 0:
                alphas = alphas.checkpoint(eager=True)
        if known is not None and known:
            alphas = spark.createDataFrame(list(known.items()), "id bigint, alpha double")
        duals = None
        if alphas is not None:
            duals = rows.select("id").join(alphas, "id", "left").fillna({"alpha": 0.0})
        return LinearSvmModel(w, s["threshold"], s["output_decision"], s["features_col"], duals=duals, n=n)

    @staticmethod
    def _barrier_ok(spark: SparkSession, drawn: DataFrame) -> bool:
        """A barrier stage needs every task running at once and a fixed set of executors."""
        conf = spark.sparkContext.getConf()
        if conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
            return False
        return drawn.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism

    @staticmethod
    def _fit_barrier(drawn: DataFrame, d: int, lam_n: float, scale: float, rounds: int):
        import sys

        from pyspark import cloudpickle

        # The task code travels by value, so executors need not have this package installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        spark = drawn.sparkSession
        out = drawn.rdd.barrier().mapPartitions(_barrier_rounds(np.zeros(d), lam_n, scale, rounds))
        frame = spark.createDataFrame(out, "kind string, id bigint, alpha double, w array<double>")
        frame = frame.checkpoint(eager=True)
        # Not first(): a barrier stage cannot run for some of its partitions only.
        w = np.asarray(frame.where(F.col("kind") == "w").collect()[0]["w"], dtype=float)
        duals = frame.where(F.col("kind") == "a").select("id", "alpha")
        return w, duals

    def first_round(self, dataset: DataFrame, **overrides) -> DataFrame:
        """One round from zero weights with one draw per block: ``block_id, drawn_id, alpha, delta``."""
        s = self._settings({**overrides, "iterations": 1, "local_iterations": 1})
        rows, n, d = self._prepare(dataset, s)
        drawn, _ = self._drawn_rows(rows, n, s)
        out = self._run_round(drawn, None, np.zeros(d), float(s["regularization"]) * n)
        return out.select(
            "block_id",
            F.col("ids")[0].alias("drawn_id"),
            F.col("dalphas")[0].alias("alpha"),
            F.col("dw").alias("delta"),
        )


def objective(train: DataFrame, weights, regularization: float = 1.0,
              label: str = "y", features: str = "features") -> DataFrame:
    """One row ``n, objective``: lambda/2 * |w|^2 plus the mean hinge loss; fails when empty."""
    w = [float(v) for v in weights]
    wrow = train.sparkSession.createDataFrame([(w,)], "w array<double>")
    scored = train.crossJoin(F.broadcast(wrow)).select(
        F.greatest(F.lit(0.0), 1 - F.col(label) * dot(features, "w")).alias("hinge")
    )
    penalty = regularization / 2.0 * float(np.dot(w, w))
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("hinge").alias("mean_hinge"))
    value = F.when(F.col("n") == 0, F.raise_error(F.lit("empty training set"))).otherwise(
        F.lit(penalty) + F.col("mean_hinge")
    )
    return agg.select("n", value.cast("double").alias("objective"))
