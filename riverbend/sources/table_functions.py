"""The tokenizer as a table function, callable by name from SQL and from the DataFrame API.

The SQL function is defined in Spark SQL itself (``RETURNS TABLE``), so a lateral call plans
as a plain ``Generate`` over JVM expressions -- no Python worker and no join. The DataFrame
form builds the generator from the same definition text, so both spellings share one
tokenizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.text import NORMALIZE_SQL, PIECES_SQL

TOKENIZER_NAME = "tokenize_words"

# Body of the table function: one row per token, 1-based position and normalized word.
TOKENIZER_BODY = (
    "SELECT CAST(pos0 + 1 AS INT) AS pos, "
    + NORMALIZE_SQL.format(piece="piece")
    + " AS word FROM (SELECT posexplode("
    + PIECES_SQL.format(text="text")
    + ") AS (pos0, piece))"
)


def register_tokenizer(spark: SparkSession, name: str = TOKENIZER_NAME) -> str:
    """Register the tokenizer as a temporary SQL table function and return its name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
        f"RETURNS TABLE (pos INT, word STRING) RETURN {TOKENIZER_BODY}"
    )
    return name


def tokenize_lateral(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """DataFrame-API call of the same tokenizer: ``keep`` columns plus ``pos`` and ``word``."""
    generator = F.expr(f"posexplode({PIECES_SQL.format(text=f'`{text}`')})").alias("pos0", "piece")
    exploded = df.select(*keep, generator)
    return exploded.select(
        *keep,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.expr(NORMALIZE_SQL.format(piece="piece")).alias("word"),
    )
