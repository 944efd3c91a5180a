"""Dense vector arithmetic on ``array<double>`` columns, evaluated in the JVM.

Vectors stay plain arrays so that Parquet, SQL and DuckDB all read them; ``VectorUDT`` is
used only at MLlib and LibSVM boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(x: Column | str, y: Column | str) -> Column:
    """Inner product of two arrays of equal length."""
    return F.aggregate(F.zip_with(_c(x), _c(y), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(x: Column | str) -> Column:
    """``x . x``."""
    return F.aggregate(_c(x), F.lit(0.0), lambda acc, v: acc + v * v)


def scale_add(a: Column | float, x: Column | str, y: Column | str) -> Column:
    """Element-wise ``a * x + y``."""
    a = a if isinstance(a, Column) else F.lit(float(a))
    return F.zip_with(_c(x), _c(y), lambda u, v: a * u + v)


def subtract(x: Column | str, y: Column | str) -> Column:
    """Element-wise ``x - y``."""
    return F.zip_with(_c(x), _c(y), lambda u, v: u - v)


def all_finite_numbers(x: Column | str) -> Column:
    """True when no element is null or NaN (an empty array qualifies)."""
    return F.forall(_c(x), lambda v: v.isNotNull() & ~F.isnan(v))


def binary_label(label: Column | str) -> Column:
    """+1.0 when the label is above 0, else -1.0; NaN gives -1.0 and null stays null.

    Spark orders NaN above every number, so NaN is tested first to match plain numeric
    comparison.
    """
    lab = _c(label)
    return (
        F.when(lab.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(lab), F.lit(-1.0))
        .when(lab > 0, F.lit(1.0))
        .otherwise(F.lit(-1.0))
    )


def above(score: Column | str, threshold: float) -> Column:
    """+1.0 when ``score > threshold``, else -1.0 (equal or NaN gives -1.0)."""
    s = _c(score)
    return F.when(~F.isnan(s) & (s > F.lit(float(threshold))), F.lit(1.0)).otherwise(F.lit(-1.0))
