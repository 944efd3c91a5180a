"""LibSVM text: ``label index:value ...`` with indices counted from 1.

Lines are validated and parsed with column expressions, so a malformed line is quarantined
with its id instead of failing the read, and the dimension comes from the data: the largest
index of any valid line. Spark's own ``libsvm`` source is used for writing (and reading
back), where vectors cross into ``VectorUDT``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.numbers import DECIMAL_PATTERN
from riverbend.functions.text import TRIM_CHARS

VALID, SKIPPED, INVALID = "valid", "skipped", "invalid"



_NUMBER = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z")
# A whole data line: a decimal label, then index:value pairs separated by runs of blanks.
LINE_PATTERN = "^" + _NUMBER + "([ \t]+[0-9]+:" + _NUMBER + r")*\z"


def classify_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status`` (valid, skipped or invalid) and, for valid lines, ``label``, ``idx``, ``val``.

    Skipped lines are not data: null, blank after trimming U+0000..U+0020, or starting with
    ``#``. A data line is valid when it is a decimal label followed by ``index:value`` pairs
    with integer indices from 1, strictly ascending. The shape is checked by one regular
    expression per line and the indices with array functions, all compiled expressions.
    """
    text = F.col(line)
    trimmed = F.btrim(text, F.lit(TRIM_CHARS))
    idx_text = F.regexp_extract_all(trimmed, F.lit("[ \t]([0-9]+):"), 1)
    idx = idx_text.try_cast("array<int>")
    val = F.regexp_extract_all(trimmed, F.lit(":([^ \t]+)"), 1).try_cast("array<double>")
    ascending = (
        (F.size(idx) == 0)
        | ((F.element_at(idx, 1) >= 1) & (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx)))
    )
    skipped = text.isNull() | (trimmed == "") | trimmed.startswith("#")
    shape_ok = trimmed.rlike(LINE_PATTERN)
    staged = df.withColumn(
        "status",
        F.when(skipped, F.lit(SKIPPED))
        # An index too large for an int casts to null, which makes the line invalid.
        .when(shape_ok & F.coalesce(ascending & F.forall(idx, lambda i: i.isNotNull()), F.lit(False)), F.lit(VALID))
        .otherwise(F.lit(INVALID)),
    )
    is_valid = F.col("status") == VALID
    label = F.regexp_extract(trimmed, "^([^ \t]+)", 1).try_cast("double")
    return (
        staged.withColumn("label", F.when(is_valid, label))
        .withColumn("idx", F.when(is_valid, idx))
        .withColumn("val", F.when(is_valid, val))
    )


# Up to this dimension the dense vector is built from one expression per index.
EXPLICIT_DIMENSION = 1024


def dense_features(classified: DataFrame, d: int) -> DataFrame:
    """Valid lines with ``features``: a dense length-``d`` vector, absent indices 0."""
    valid = classified.where(F.col("status") == VALID)
    lookup = F.map_from_arrays(F.col("idx"), F.col("val"))
    if d == 0:
        features = F.array().cast("array<double>")
    elif d <= EXPLICIT_DIMENSION:
        features = F.array(*[F.coalesce(F.element_at(lookup, F.lit(i)), F.lit(0.0)) for i in range(1, d + 1)])
    else:
        features = F.transform(F.sequence(F.lit(1), F.lit(d)),
                               lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0)))
    return valid.withColumn("features", features.cast("array<double>")).drop("idx", "val")


def max_index(classified: DataFrame) -> int:
    """The largest feature index over valid lines (0 when there is none)."""
    row = classified.where(F.col("status") == VALID).agg(F.max(F.array_max("idx")).alias("d")).first()
    return int(row["d"] or 0)


def parse_lines(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame, int]:
    """Parse LibSVM lines: ``(vectors, quarantine, d)``.

    ``vectors`` keeps the input columns (minus ``line``) plus ``label`` and ``features``;
    ``quarantine`` holds the invalid data lines as they are.
    """
    classified = classify_lines(df, line)
    d = max_index(classified)
    vectors = dense_features(classified, d).drop(line, "status")
    quarantine = classified.where(F.col("status") == INVALID).drop("status", "label", "idx", "val")
    return vectors, quarantine, d


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write labeled vectors as LibSVM text files, replacing earlier output."""
    out = df.select(F.col(label).cast("double").alias("label"), array_to_vector(features).alias("features"))
    out.write.format("libsvm").mode("overwrite").save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LibSVM files as ``label double, features array<double>`` of length ``num_features``."""
    raw = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return raw.select("label", vector_to_array("features").alias("features"))
