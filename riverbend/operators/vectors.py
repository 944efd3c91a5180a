"""Operators over labeled vectors: validation, sums, means, blocks.

A row is valid when its label is present and its features are present, free of nulls and
NaNs, and of the common length ``d`` of all present feature lists. The common length is
checked once; a mismatch fails the job instead of silently dropping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.functions.vectors import all_finite_numbers, subtract
from riverbend.operators.ordering import global_offsets


def dimension_check(df: DataFrame, features: str = "features") -> DataFrame:
    """One row ``dim, rows`` for present feature lists; raises when lengths differ or none exist.

    ``min``/``max``/``count`` combine map-side, and ``raise_error`` fires on the executors,
    so the check is one pass with no shuffle of rows.
    """
    present = df.where(F.col(features).isNotNull())
    stats = present.agg(
        F.min(F.size(features)).alias("lo"), F.max(F.size(features)).alias("hi"), F.count(F.lit(1)).alias("rows")
    )
    sizes = F.concat(F.lit("feature vectors differ in size: "), F.col("lo").cast("string"), F.lit(" and "), F.col("hi").cast("string"))
    # The check is a filter: as a column it would not run where only the row count is asked for.
    right = (
        F.when(F.col("rows") == 0, F.raise_error(F.lit("no feature vectors to size")).cast("boolean"))
        .when(F.col("lo") != F.col("hi"), F.raise_error(sizes).cast("boolean"))
        .otherwise(True)
    )
    return stats.where(right).select(F.col("lo").cast("int").alias("dim"), "rows")


def common_dimension(df: DataFrame, features: str = "features") -> int:
    """The common feature length as a Python int (one small aggregate job)."""
    return int(dimension_check(df, features).first()["dim"])


def valid_vectors(df: DataFrame, d: int, label: str = "label", features: str = "features") -> DataFrame:
    """Rows with a label and finite features of length ``d``."""
    return df.where(
        F.col(label).isNotNull()
        & F.col(features).isNotNull()
        & (F.size(features) == d)
        & all_finite_numbers(features)
    )


def element_sums(df: DataFrame, d: int, features: str = "features") -> DataFrame:
    """One row: ``n`` and the element-wise ``total`` (``d`` zeros when empty).

    Each element is its own ``sum`` aggregate, so the whole reduction is one partial plus
    one final aggregation of ``d`` numbers per task.
    """
    sums = [F.coalesce(F.sum(F.col(features)[i]), F.lit(0.0)) for i in range(d)]
    return df.agg(F.count(F.lit(1)).alias("n"), F.array(*sums).cast("array<double>").alias("total"))


def element_means(df: DataFrame, d: int, features: str = "features") -> DataFrame:
    """One row ``mean``; raises when ``df`` is empty."""
    sums = element_sums(df, d, features)
    mean = F.transform("total", lambda v: v / F.col("n"))
    return sums.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit("no rows to average"))).otherwise(mean).alias("mean")
    )


def center(df: DataFrame, mean_row: DataFrame, features: str = "features", out: str = "centered") -> DataFrame:
    """Subtract a one-row mean vector from every row.

    The mean is a single row by construction, so broadcasting it is safe at any data size.
    """
    return df.crossJoin(F.broadcast(mean_row)).withColumn(out, subtract(features, "mean")).drop("mean")


def with_total_count(df: DataFrame, out: str = "n") -> DataFrame:
    """Pair every row with the one-row total row count (a broadcast scalar cross join)."""
    total = df.agg(F.count(F.lit(1)).alias(out))
    return df.crossJoin(F.broadcast(total))


def first_by_id(df: DataFrame, id_col: str, value: str, out: str) -> DataFrame:
    """One row holding ``value`` of the row with the smallest ``id_col`` (a partial aggregate)."""
    return df.agg(F.min_by(F.col(value), F.col(id_col)).alias(out))


def assign_blocks(df: DataFrame, k: int, id_col: str, block: str = "block_id", idx: str = "idx") -> DataFrame:
    """Spread rows over ``k`` blocks of near-equal size, with the place inside the block.

    Rows are ranked by ``id_col`` with a distributed prefix count; rank ``r`` goes to block
    ``r mod k`` at index ``r div k``. Block sizes differ by at most one, and inside a block
    the index follows ``id_col``.
    """
    ranked = global_offsets(df, [id_col], None, out="_rank")
    return ranked.withColumn(block, (F.col("_rank") % k).cast("int")).withColumn(
        idx, F.floor(F.col("_rank") / k).cast("int")
    ).drop("_rank")
