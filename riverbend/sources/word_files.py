"""Delimited word files: records end at one character, fields are split by another.

A landed file is one string (its whole body). Records are the pieces between record
delimiters, numbered from 1 in body order, so a body ending in the delimiter has a final
empty record. With ``header`` on, record 1 is the header and is skipped; with a comment
prefix, records starting with it are comments. Empty records carry nothing. A record holding
the field delimiter has more fields than the one-field ``words`` schema: it is malformed and
goes to quarantine together with its file and record number.

Everything is column expressions over the body (``split`` then ``posexplode``), so a file
is parsed inside one task with no shuffle. Files on disk may be larger than a task should read;
:func:`read_delimited_files` splits them and numbers their records across tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Record kinds, in the order they are decided: header, comment, empty, malformed, kept.
HEADER, COMMENT, EMPTY, MALFORMED, KEPT = "header", "comment", "empty", "malformed", "kept"


@dataclass(frozen=True)
class DelimitedFormat:
    """Options of a one-field delimited text format."""

    record_delim: str = "$"
    field_delim: str = "#"
    header: bool = True
    comment: str | None = "%"

    def records(self, body: Column) -> Column:
        """All records of ``body`` in order, trailing empty record kept."""
        return F.split(body, re.escape(self.record_delim), -1)

    def kind(self, rec_no: Column, record: Column) -> Column:
        """Kind of a record given its 1-based number and text."""
        expr = F.when(F.lit(self.header) & (rec_no == 1), F.lit(HEADER))
        if self.comment is not None:
            expr = expr.when(record.startswith(self.comment), F.lit(COMMENT))
        return (
            expr.when(record == "", F.lit(EMPTY))
            .when(F.instr(record, self.field_delim) > 0, F.lit(MALFORMED))
            .otherwise(F.lit(KEPT))
        )


# The format of the word files: '$' ends records, '#' separates fields, a header, '%' comments.
WORD_FILE_FORMAT = DelimitedFormat("$", "#", header=True, comment="%")

# The typed one-field reading: only the two delimiters, no header and no comments.
TYPED_RECORD_FORMAT = DelimitedFormat("$", "#", header=False, comment=None)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("rec_no", T.IntegerType()),
        T.StructField("words", T.StringType()),
    ]
)


def classify_records(
    files: DataFrame, fmt: DelimitedFormat = WORD_FILE_FORMAT, file_key: str = "file_id", body: str = "body"
) -> DataFrame:
    """One row per record of every file: ``file_key``, ``rec_no``, ``record``, ``kind``."""
    exploded = files.select(
        F.col(file_key), F.posexplode(fmt.records(F.col(body))).alias("pos0", "record")
    )
    rec_no = (F.col("pos0") + 1).cast("int")
    return exploded.select(
        F.col(file_key), rec_no.alias("rec_no"), "record", fmt.kind(rec_no, F.col("record")).alias("kind")
    )


def read_records(
    files: DataFrame, fmt: DelimitedFormat = WORD_FILE_FORMAT, file_key: str = "file_id", body: str = "body"
) -> tuple[DataFrame, DataFrame]:
    """Parse file bodies into the one-field schema.

    Returns ``(records, quarantine)``: records are ``file_key, rec_no, words`` for kept
    records; quarantine holds ``file_key, rec_no, record`` of malformed ones. Header,
    comment and empty records are skipped. Both come from one classified plan, so a caller
    that needs both should persist ``classify_records`` first.
    """
    classified = classify_records(files, fmt, file_key, body)
    records = classified.where(F.col("kind") == KEPT).select(
        F.col(file_key), "rec_no", F.col("record").alias("words")
    )
    if file_key == "file_id":
        # Bound to the declared one-field record schema (types and column order).
        records = records.to(RECORD_SCHEMA)
    quarantine = classified.where(F.col("kind") == MALFORMED).select(F.col(file_key), "rec_no", "record")
    return records, quarantine


def numbered_records(spark: SparkSession, path: str, record_delim: str = "$") -> DataFrame:
    """``path, rec_no, record`` of the text files at ``path``, where several tasks may share a file.

    Each task numbers the records of its stretch of a file; the number of records in the stretches
    before it, one row per stretch, is added. A delimiter at the end of a file ends its last record.
    """
    rows = spark.read.text(path, lineSep=record_delim).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("record"),
    )
    blocks = rows.groupBy("path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    placed = rows.join(blocks.select("path", "_block", shift.alias("_shift")), ["path", "_block"])
    return placed.select("path", (F.col("_at") + F.col("_shift")).cast("int").alias("rec_no"), "record")


def read_delimited_files(
    spark: SparkSession, path: str, fmt: DelimitedFormat = WORD_FILE_FORMAT, stream: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read delimited text files from ``path`` (batch, or as a stream of new files).

    Returns kept and malformed records, keyed by file path, as :func:`read_records` does. A batch
    splits large files between tasks; a stream takes each new file whole.
    """
    if stream:
        files = spark.readStream.format("text").option("wholetext", True).load(path)
        files = files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
        return read_records(files, fmt, file_key="path", body="body")
    records = numbered_records(spark, path, fmt.record_delim)
    classified = records.withColumn("kind", fmt.kind(F.col("rec_no"), F.col("record")))
    kept = classified.where(F.col("kind") == KEPT).select("path", "rec_no", F.col("record").alias("words"))
    return kept, classified.where(F.col("kind") == MALFORMED).select("path", "rec_no", "record")


def validate_files(files: DataFrame, fmt: DelimitedFormat = WORD_FILE_FORMAT) -> DataFrame:
    """Per-file report: header text and counts of records after it by kind.

    Computed with array functions on each file's record list, so it needs no explode and no
    shuffle: one output row per input file. A record that is both a comment and holds the
    field delimiter counts as a comment, as in :meth:`DelimitedFormat.kind`.
    """
    recs = fmt.records(F.col("body"))
    rest = F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0))) if fmt.header else recs

    def is_comment(r: Column) -> Column:
        return r.startswith(fmt.comment) if fmt.comment is not None else F.lit(False)

    def is_empty(r: Column) -> Column:
        return r == ""

    def has_field(r: Column) -> Column:
        return F.instr(r, fmt.field_delim) > 0

    def count(pred) -> Column:
        return F.size(F.filter(rest, pred)).cast("int")

    header = F.element_at(recs, 1) if fmt.header else F.lit(None).cast("string")
    return files.select(
        "file_id",
        "path",
        header.alias("header"),
        F.size(rest).cast("int").alias("records"),
        count(is_comment).alias("comments"),
        count(lambda r: ~is_comment(r) & is_empty(r)).alias("empty"),
        count(lambda r: ~is_comment(r) & ~is_empty(r) & has_field(r)).alias("malformed"),
        count(lambda r: ~is_comment(r) & ~is_empty(r) & ~has_field(r)).alias("kept"),
    )
