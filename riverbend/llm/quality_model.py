"""Learned document quality: boosted trees over statistics of the whole text.

The statistics describe form and not content: how long words and lines are, how much repeats,
and which share of the text each kind of character takes. Labels name documents by id.

Trees are fitted on at most ``max_rows`` labelled documents, those whose hashed ids come first;
this bounds what reaches the cluster's driver. Every document is scored, in the tasks that read it.

Null and empty texts have statistics of zero and are scored like any other. Rows that repeat a
labelled id train once. Ids with contradicting labels, labels that are null, and labels without a
document are not used; without any usable label every score is 0.5. Columns of the input named
like an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.boosting import FlatTrees, fit
from riverbend.session import read_table

MAX_ROWS = 40_000
GOOD_SCORE = 0.7

# Kinds of UTF-8 bytes whose share of the text is a statistic; each mark is one of its own.
_BYTES = np.arange(256)
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b" \t\n\x0b\x0c\r")),
    _BYTES >= 128,
    *(_BYTES == mark for mark in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"),
]
_KIND_OF_BYTE = np.array(_KINDS, float).T
N_STATISTICS = 12 + len(_KINDS)


def text_statistics(text: str | None) -> np.ndarray:
    """The statistics of one text, all zero if it has no characters."""
    if not text:
        return np.zeros(N_STATISTICS)
    raw = text.encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    used = shares[shares > 0]
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    n = max(1, len(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    sizes = [len(words), len(lines), lengths.mean(), lengths.std(), lengths.max(), (lengths <= 3).mean()]
    # The number of different words grows more slowly than the text, roughly with its square root.
    variety = [len(set(words)) / n, len(set(words)) / n**0.5, len(set(zip(words, words[1:], words[2:]))) / n, repeats / n]
    return np.array([*sizes, *variety, 1 - len(set(lines)) / max(1, len(lines)), -(used * np.log2(used)).sum(), *(shares @ _KIND_OF_BYTE)])


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], np.float64).reshape(-1, N_STATISTICS)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_ROWS) -> FlatTrees:
    """Trees that predict ``label`` (0 or 1, in ``labels`` by ``doc_id``) from the texts of ``docs``."""
    wanted = labels.where(f"doc_id IS NOT NULL AND `{label}` IN (0, 1)").groupBy("doc_id").agg(F.min(label).cast("double").alias("label"), F.max(label).alias("_high"))
    sample = wanted.where("label = _high").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "label")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "row": [r.tobytes() for r in _table(batch["text"])]})

    # The sample is at most ``max_rows`` ids, so sending it to every task has a bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(measure, "doc_id long, label double, row binary")
    found = rows.groupBy("doc_id").agg(F.min("label").alias("label"), F.min("row").alias("row")).toPandas().sort_values("doc_id")
    return fit(np.frombuffer(b"".join(found["row"]), np.float64).reshape(-1, N_STATISTICS), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: FlatTrees) -> DataFrame:
    """Add ``score``, the probability of a good label, to ``docs``."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(_table(texts)))

    return docs.withColumn("score", score("text"))


def in_held_out_quarter(doc_id: Column) -> Column:
    """Documents that no model learns from, so that its quality can be measured on them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, from the labels of three quarters of them."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), in_held_out_quarter(F.col("doc_id"))
    trees = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_quality(docs, trees)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
