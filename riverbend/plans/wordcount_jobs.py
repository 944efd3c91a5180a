"""End-to-end word-count jobs over landed word files and streamed text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.text import token_count
from riverbend.operators.changelog import emit_changelog
from riverbend.operators.ordering import global_offsets
from riverbend.operators.tokens import count_words, explode_tokens
from riverbend.plans.duckdb_text import WORD_FILE_TOKENS
from riverbend.session import job_dir, read_table, temp_view
from riverbend.sources.quarantine import store_quarantine
from riverbend.sources.sinks import read_delimited, write_delimited
from riverbend.sources.table_functions import register_tokenizer
from riverbend.sources.word_files import WORD_FILE_FORMAT, read_records
from riverbend.streaming.sinks import RetractSink

FILE_WORD_COUNTS_SQL = f"SELECT word, count(*) AS cnt FROM ({WORD_FILE_TOKENS}) GROUP BY word"


def file_word_counts_csv(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Word counts of the kept word-file records, written as ``word,cnt`` text and read back.

    The counts are computed once (checkpointed), written with overwrite, and the written
    folder is what the job returns. Malformed records are stored in the folder ``quarantine``
    (by default a fresh one).
    """
    records, rejected = read_records(read_table(spark, tables_dir, "word_files"), WORD_FILE_FORMAT)
    store_quarantine(rejected, "file-word-counts", quarantine)
    counts = count_words(explode_tokens(records, "words", [])).checkpoint(eager=True)
    path = job_dir(spark, "file-word-counts")
    write_delimited(counts, path)
    return read_delimited(spark, path, "word STRING, cnt BIGINT")


def file_word_counts_via_changelog(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Word counts through SQL with the registered tokenizer, sent as a changelog to a retract sink.

    Records are numbered in file order, tokenized by the SQL table function in a lateral
    join, and every change of a count is emitted as a withdrawal and an addition. The sink
    stores signed counts; folding it yields the final table. Malformed records are stored in
    the folder ``quarantine`` (by default a fresh one).
    """
    records, rejected = read_records(read_table(spark, tables_dir, "word_files"), WORD_FILE_FORMAT)
    store_quarantine(rejected, "file-word-changelog", quarantine)
    numbered = global_offsets(records.withColumn("n_tokens", token_count("words")).where(F.col("n_tokens") > 0),
                              ["file_id", "rec_no"], "n_tokens", out="before")
    view = temp_view(numbered, "numbered_records")
    name = register_tokenizer(spark)
    toks = spark.sql(f"SELECT r.before + t.pos AS seq, t.word FROM {view} AS r, LATERAL {name}(r.words) AS t")
    sink = RetractSink(job_dir(spark, "file-word-changelog"), ["word", "cnt"])
    sink.write(emit_changelog(toks), 0)
    folded = sink.read(spark)
    return folded.select("word", "cnt")
