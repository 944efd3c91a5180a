"""Jobs over ``labeled_vectors``: validation, vector arithmetic, blocks and SVM scoring.

Checks use fixed weights ``w0``: the features of the valid training row with the smallest
``vec_id``, computed in Spark as a one-row side input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.vectors import binary_label, dot, scale_add, squared_norm
from riverbend.ml.svm import LinearSvm, LinearSvmModel, objective
from riverbend.ml.svm_selection import select_regularization
from riverbend.operators import vectors as vops
from riverbend.session import read_table


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_vectors")


def valid_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Valid labeled vectors and their common length ``d`` (fails on mismatched lengths)."""
    df = _vectors(spark, tables_dir)
    d = vops.common_dimension(df)
    return vops.valid_vectors(df, d), d


def _w0(valid: DataFrame) -> DataFrame:
    train = valid.where(F.col("split") == "train")
    return vops.first_by_id(train, "vec_id", "features", "w0")


# DuckDB: the valid rows and w0.
VALID_SQL = """
SELECT * FROM labeled_vectors
WHERE label IS NOT NULL AND features IS NOT NULL
  AND len(features) = (SELECT max(len(features)) FROM labeled_vectors WHERE features IS NOT NULL)
  AND len(list_filter(features, lambda v: v IS NULL OR isnan(v))) = 0
"""
W0_SQL = f"(SELECT features FROM ({VALID_SQL}) WHERE split = 'train' ORDER BY vec_id LIMIT 1)"


def _dot_sql(a: str, b: str) -> str:
    """DuckDB inner product that tolerates being evaluated ahead of the validity filter."""
    return f"list_sum(list_transform(range(1, len({a}) + 1), lambda i: {a}[i] * {b}[i]))"


def vector_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common length of all present feature lists and how many there are."""
    return vops.dimension_check(_vectors(spark, tables_dir))


VECTOR_DIMENSION_SQL = """
SELECT CAST(min(len(features)) AS INTEGER) AS dim, count(*) AS rows
FROM labeled_vectors WHERE features IS NOT NULL
"""


def vector_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sum of the valid vectors."""
    valid, d = valid_rows(spark, tables_dir)
    return vops.element_sums(valid, d)


VECTOR_TOTAL_SQL = f"""
WITH v AS ({VALID_SQL}),
     d AS (SELECT max(len(features)) AS d FROM labeled_vectors WHERE features IS NOT NULL),
     s AS (SELECT i, coalesce(sum(v.features[i]), 0.0) AS s
           FROM d, range(1, d.d + 1) AS r(i) LEFT JOIN v ON true GROUP BY i)
SELECT (SELECT count(*) FROM v) AS n, list(s ORDER BY i) AS total FROM s
"""


def vector_dots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared norm and product with w0 of every valid vector."""
    valid, _ = valid_rows(spark, tables_dir)
    joined = valid.crossJoin(F.broadcast(_w0(valid)))
    return joined.select("vec_id", squared_norm("features").alias("sq_norm"), dot("features", "w0").alias("dot_w0"))


VECTOR_DOTS_SQL = f"""
SELECT vec_id, {_dot_sql('features', 'features')} AS sq_norm, {_dot_sql('features', 'W0')} AS dot_w0
FROM ({VALID_SQL}), (SELECT {W0_SQL} AS W0)
"""


def scaled_plus_w0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``0.5 * x + w0`` for every valid vector."""
    valid, _ = valid_rows(spark, tables_dir)
    joined = valid.crossJoin(F.broadcast(_w0(valid)))
    return joined.select("vec_id", scale_add(0.5, "features", "w0").alias("out"))


SCALED_PLUS_W0_SQL = f"""
SELECT vec_id, list_transform(range(1, len(features) + 1), lambda i: 0.5 * features[i] + w0[i]) AS out
FROM ({VALID_SQL}), (SELECT {W0_SQL} AS w0)
"""


def with_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vectors with a constant feature of 1.0 appended."""
    valid, _ = valid_rows(spark, tables_dir)
    return valid.select("vec_id", "label", F.array_append("features", F.lit(1.0)).alias("features"))


WITH_BIAS_SQL = f"SELECT vec_id, label, list_append(features, 1.0) AS features FROM ({VALID_SQL})"


def binarized_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels mapped to the SVM classes +1 / -1."""
    return _vectors(spark, tables_dir).select("vec_id", "label", binary_label("label").alias("y"))


BINARIZED_LABELS_SQL = """
SELECT vec_id, label,
       CASE WHEN label IS NULL THEN NULL WHEN isnan(label) THEN -1.0 WHEN label > 0 THEN 1.0 ELSE -1.0 END AS y
FROM labeled_vectors
"""


def train_with_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid training row paired with the training row count."""
    valid, _ = valid_rows(spark, tables_dir)
    train = valid.where(F.col("split") == "train").select("vec_id")
    return vops.with_total_count(train)


TRAIN_WITH_COUNT_SQL = f"""
SELECT vec_id, count(*) OVER () AS n FROM ({VALID_SQL}) WHERE split = 'train'
"""


def centered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid vectors minus the training mean, the mean broadcast as a one-row side input."""
    valid, d = valid_rows(spark, tables_dir)
    mean = vops.element_means(valid.where(F.col("split") == "train"), d)
    return vops.center(valid, mean).select("vec_id", "centered")


CENTERED_VECTORS_SQL = f"""
WITH v AS ({VALID_SQL}),
     m AS (SELECT list(mu ORDER BY i) AS m FROM (
             SELECT i, avg(features[i]) AS mu FROM v, range(1, len(features) + 1) AS r(i)
             WHERE split = 'train' GROUP BY i))
SELECT vec_id, list_transform(range(1, len(features) + 1), lambda i: features[i] - m[i]) AS centered FROM v, m
"""


def training_blocks(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Valid training rows spread over ``k`` near-equal blocks with their place in the block."""
    valid, _ = valid_rows(spark, tables_dir)
    train = valid.where(F.col("split") == "train").select("vec_id")
    return vops.assign_blocks(train, k, "vec_id").select("vec_id", "block_id", "idx")


# --- SVM scoring with fixed weights -----------------------------------------------------


def _fixed_model(valid: DataFrame, threshold: float = 0.0) -> LinearSvmModel:
    row = _w0(valid).first()
    if row is None or row["w0"] is None:
        raise ValueError("no valid training row to take weights from")
    return LinearSvmModel(row["w0"], threshold=threshold)


def _test_rows(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("split") == "test")


def decision_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw score ``w0 . x`` of every valid test vector."""
    valid, _ = valid_rows(spark, tables_dir)
    model = _fixed_model(valid)
    model.output_decision = True
    return model.transform(_test_rows(valid)).select("vec_id", "score")


DECISION_SCORES_SQL = f"""
SELECT vec_id, {_dot_sql('features', 'W0')} AS score FROM ({VALID_SQL}), (SELECT {W0_SQL} AS W0) WHERE split = 'test'
"""


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and +1/-1 class of every valid test vector at threshold 0."""
    valid, _ = valid_rows(spark, tables_dir)
    return _fixed_model(valid).transform(_test_rows(valid)).select("vec_id", "score", "prediction")


PREDICTIONS_SQL = f"""
SELECT vec_id, score, CASE WHEN NOT isnan(score) AND score > 0 THEN 1.0 ELSE -1.0 END AS prediction
FROM ({DECISION_SCORES_SQL})
"""


def truth_prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True class and predicted class of every valid test vector."""
    valid, _ = valid_rows(spark, tables_dir)
    scored = _fixed_model(valid).transform(_test_rows(valid))
    return scored.select("vec_id", binary_label("label").alias("truth"), "prediction")


TRUTH_PREDICTION_SQL = f"""
SELECT p.vec_id, CASE WHEN isnan(v.label) THEN -1.0 WHEN v.label > 0 THEN 1.0 ELSE -1.0 END AS truth, p.prediction
FROM ({PREDICTIONS_SQL}) AS p JOIN ({VALID_SQL}) AS v USING (vec_id)
"""


def fixed_weight_objective(spark: SparkSession, tables_dir: str, regularization: float = 1.0) -> DataFrame:
    """Primal objective of w0 on the valid training rows."""
    valid, _ = valid_rows(spark, tables_dir)
    train = valid.where(F.col("split") == "train").withColumn("y", binary_label("label"))
    w = _fixed_model(valid).weights
    return objective(train, w, regularization)


FIXED_WEIGHT_OBJECTIVE_SQL = f"""
WITH v AS (SELECT *, CASE WHEN isnan(label) THEN -1.0 WHEN label > 0 THEN 1.0 ELSE -1.0 END AS y
           FROM ({VALID_SQL}), (SELECT {W0_SQL} AS W0) WHERE split = 'train')
SELECT count(*) AS n,
       0.5 * any_value({_dot_sql('W0', 'W0')})
       + avg(greatest(0.0, 1 - y * {_dot_sql('features', 'W0')})) AS objective
FROM v
"""


# --- SVM training -----------------------------------------------------------------------


def _svm_input(valid: DataFrame) -> DataFrame:
    train = valid.where(F.col("split") == "train")
    return train.select(F.col("vec_id").alias("id"), binary_label("label").alias("y"), "features")


def first_round_updates(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """One dual coordinate ascent round from zero weights, one draw per block."""
    valid, _ = valid_rows(spark, tables_dir)
    svm = LinearSvm(blocks=k, regularization=1.0, stepsize=1.0, seed=seed)
    return svm.first_round(_svm_input(valid))


def fitted_weights(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train the SVM with its defaults (K = parallelism, T = H = 10, lambda = 1) and return n, weights."""
    valid, _ = valid_rows(spark, tables_dir)
    model = LinearSvm(seed=seed).fit(_svm_input(valid))
    return spark.createDataFrame([(model.n, model.weights)], "n bigint, weights array<double>")


def svm_regularization_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the SVM per regularization, by five-fold cross-validation and on the test vectors."""
    valid, d = valid_rows(spark, tables_dir)
    rows = valid.select(F.col("vec_id").alias("id"), "split", binary_label("label").alias("y"), "features")
    return select_regularization(rows, d, [1.0, 0.1, 0.01, 0.001])
