"""Separated text records bound by position to a declared schema.

A record is one string, whatever line breaks it holds. Its fields are the pieces between
separators, without quoting. A record is accepted only as a whole: with another number of fields
than the schema has, or a field that is no number where one is declared, all its values are
withheld, so no value ever moves into a neighbouring column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbend.functions.numbers import is_decimal, parse_decimal

WRONG_FIELDS, NO_NUMBER = "fields", "number"


def as_record(columns: list[str], sep: str = ",") -> Column:
    """The values of a row as one text record; null is written as nothing."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def _is_typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return F.lit(True)
    return is_decimal(value) if isinstance(kind, T.DoubleType) else value.try_cast(kind).isNotNull()


def bind_records(records: DataFrame, schema: T.StructType, record: str = "record", sep: str = ",", key: str | None = None) -> DataFrame:
    """Add ``fields`` (their number), ``reason`` (null if accepted) and one column per field of ``schema``.

    ``key`` names a field that rejected records keep if it can be read, so that they can be found.
    Null records have no fields. Other columns of ``records`` that share a name are replaced.
    """
    values = F.split(F.col(record), re.escape(sep), -1)
    place = {f.name: F.get(F.col("_values"), F.lit(i)) for i, f in enumerate(schema)}
    typed = F.lit(True)
    for f in schema:
        typed = typed & F.coalesce(_is_typed(place[f.name], f.dataType), F.lit(False))
    kept = [c for c in records.columns if c not in (*schema.names, "fields", "reason")]
    counted = records.select(*kept, F.coalesce(values, F.array().cast("array<string>")).alias("_values")).withColumn("fields", F.size("_values"))
    reason = F.when(F.col("fields") != len(schema), WRONG_FIELDS).when(~typed, NO_NUMBER)
    parse = lambda f: parse_decimal(place[f.name]) if isinstance(f.dataType, T.DoubleType) else place[f.name].try_cast(f.dataType)
    bound = [F.when(F.col("reason").isNull() | F.lit(f.name == key), parse(f)).alias(f.name) for f in schema]
    return counted.withColumn("reason", reason).select(*kept, "fields", "reason", *bound)
