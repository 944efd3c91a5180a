"""Operators over lists of integers stored one element per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbend.functions.numbers import divisor_sum
from riverbend.operators.ordering import DEFAULT_CHUNK_ROWS, keyed_running_total, smallest_per_key


def keep_even(df: DataFrame, value: str = "n") -> DataFrame:
    """Rows whose value is even (zero and negative evens included); nulls dropped."""
    return df.where(F.col(value) % 2 == 0)


def smallest(df: DataFrame, value: str = "n", tiebreak: str = "num_id", k: int = 5) -> DataFrame:
    """The ``k`` smallest non-null values overall, ``rank`` 1..k; a per-task top-k then a merge."""
    top = df.where(F.col(value).isNotNull()).orderBy(value, tiebreak).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(value, tiebreak)).cast("int"))
    return ranked.select("rank", value)


def total(df: DataFrame, value: str = "n") -> DataFrame:
    """Sum of all non-null values as bigint; 0 when there are none."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0).cast("long")).alias("total"))


def total_per_list(df: DataFrame, key: str = "list_id", value: str = "n") -> DataFrame:
    """Sum per list; null when all of a list's values are null."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("total"))


def divisor_total_per_list(df: DataFrame, key: str = "list_id", value: str = "n") -> DataFrame:
    """Per list, the sum of each value's divisor sum (0 when nothing adds)."""
    return df.groupBy(key).agg(
        F.coalesce(F.sum(divisor_sum(value)), F.lit(0).cast("long")).alias("divisor_total")
    )


def running_total(
    df: DataFrame,
    key: str = "list_id",
    order: tuple[str, ...] = ("pos", "num_id"),
    value: str = "n",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Running sum of non-null values per list in list order; a null adds nothing.

    Chunks of ``chunk_rows`` consecutive positions bound the work of one window task even for
    a list holding a large share of all rows.
    """
    chunk = F.floor(F.col(order[0]) / chunk_rows)
    return keyed_running_total(
        df, [key], list(order), F.coalesce(F.col(value).cast("long"), F.lit(0)), chunk, out="running"
    )


def list_summary(df: DataFrame, key: str = "list_id", value: str = "n", tiebreak: str = "num_id", k: int = 5) -> DataFrame:
    """Per list: rows, even values, the k smallest values, sum and sum of divisor sums.

    The grouped aggregates combine map-side; the k smallest come from a salted two-stage
    top-k, so only at most k values per list are ever gathered into an array.
    """
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(value) % 2 == 0, 1)).alias("evens"),
        F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0).cast("long")).alias("total"),
        F.coalesce(F.sum(divisor_sum(value)), F.lit(0).cast("long")).alias("divisor_total"),
    )
    low = smallest_per_key(df.where(F.col(value).isNotNull()), [key], value, tiebreak, k)
    low_lists = low.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", value))), lambda s: s[value]).alias("smallest")
    )
    joined = stats.join(low_lists, key, "left")
    return joined.select(
        key,
        "n_rows",
        "evens",
        F.coalesce(F.col("smallest"), F.array().cast("array<int>")).alias("smallest"),
        "total",
        "divisor_total",
    )
