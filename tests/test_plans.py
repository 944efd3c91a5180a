"""Plan shapes that matter at scale: shuffles, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbend.ml.svm import LinearSvm
from riverbend.operators.ordering import global_offsets
from riverbend.plans import event_jobs as ej
from riverbend.plans import text_jobs as tj
from riverbend.plans import vector_jobs as vj
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_shuffle_once_after_partial_aggregation(spark):
    plan = _plan(tj.line_word_counts(spark, tables_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<words:string>" in plan


def test_hourly_windows_push_the_null_filter_and_prune_columns(spark):
    plan = _plan(ej.hourly_lines_tokens(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_ts)]" in plan
    assert "ingest_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_svm_round_needs_no_shuffle(spark):
    d = tables_dir("sf0.001")
    valid, dim = vj.valid_rows(spark, d)
    train = valid.where(F.col("split") == "train").select(
        F.col("vec_id").alias("id"), F.when(F.col("label") > 0, 1.0).otherwise(-1.0).alias("y"), "features"
    )
    svm = LinearSvm(blocks=4, iterations=2, local_iterations=2, seed=1)
    s = svm._settings({})
    rows, n, _ = svm._prepare(train, s)
    drawn, _ = svm._drawn_rows(rows, n, s)
    round_plan = _plan(svm._run_round(drawn.where(F.col("round") == 0), None, np.zeros(dim), float(n), {}))
    assert "Exchange" not in round_plan


@pytest.mark.parametrize("weight", [None, "w"])
def test_global_offsets_shuffle_the_rows_once(spark, weight):
    placed = global_offsets(spark.range(1000).selectExpr("id", "id % 7 AS w"), ["id"], weight)
    # The rows were dealt and stored by range; after that only the totals of the ranges move.
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    before = {r.id: r.offset for r in placed.collect()}
    assert before == {i: sum(j % 7 for j in range(i)) if weight else i for i in range(1000)}


def test_svm_blocks_are_spread_over_all_task_slots(spark):
    rows = spark.createDataFrame([(i, 1.0 if i % 2 else -1.0, [float(i % 7), 1.0]) for i in range(100)], "id long, y double, features array<double>")
    svm = LinearSvm(blocks=16, iterations=2, local_iterations=3, seed=1)
    drawn, _ = svm._drawn_rows(svm._prepare(rows, svm.settings)[0], 100, svm.settings)
    used = drawn.where("round = 0").select(F.spark_partition_id()).distinct().count()
    assert drawn.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and used > 1
