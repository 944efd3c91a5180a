"""Batch sinks: declared tables bound by position, delimited text and LibSVM files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import job_dir

# Marker written for a null field, so that a null and an empty string read back apart
# (the conventional \N of bulk-load formats).
NULL_MARKER = "\\N"


def declare_table(spark: SparkSession, name: str, ddl: str, location: str | None = None) -> str:
    """Declare an empty Parquet table ``name`` with columns ``ddl`` at a fresh shared location.

    Returns the location. The table is external: dropping it later removes only metadata.
    """
    location = location or job_dir(spark, f"table-{name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
    return location


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert ``df`` into an existing table; columns bind by position, not by name."""
    df.write.insertInto(table, overwrite=overwrite)


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its string columns."""
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes])


def write_delimited(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n") -> None:
    """Write ``df`` as delimited text lines to a folder, replacing earlier output.

    Values are quoted where they hold a delimiter, a quote or a line break; an empty string is
    written as ``""`` and a null as the marker ``\\N``; leading and trailing blanks are kept. A
    text that begins with a backslash gets a second one, so none can pass for the marker.
    Reading back with :func:`read_delimited` restores the rows exactly.
    """
    (
        _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)).write.mode("overwrite")
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", line_sep: str = "\n") -> DataFrame:
    """Read text written by :func:`write_delimited` back with a declared schema."""
    stored = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("lineSep", line_sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _texts(stored, lambda c: F.when(c.startswith("\\"), c.substr(F.lit(2), F.length(c))).otherwise(c))
