"""Text jobs over the ``text_lines`` and ``word_files`` tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it needs
from ``tables_dir`` and returns its result lazily. Reference SQL for DuckDB, over views
named like the tables, sits next to the job it checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.text import NORMALIZE_SQL, PIECES_SQL, normalize_piece, raw_pieces, tokens
from riverbend.operators.graph import page_rank
from riverbend.operators.tokens import (
    count_words,
    explode_tokens,
    format_counts,
    keywords,
    top_words,
    word_counts,
    word_successors,
)
from riverbend.plans.duckdb_text import TEXT_LINE_TOKENS, WORD_FILE_RECORDS, WORD_FILE_TOKENS, pieces_of, word_of
from riverbend.session import job_dir, read_table, temp_view
from riverbend.sources.quarantine import store_quarantine
from riverbend.sources.word_files import (
    TYPED_RECORD_FORMAT,
    WORD_FILE_FORMAT,
    read_records,
    validate_files,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _line_tokens(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    return explode_tokens(_lines(spark, tables_dir), "words", keep)


# --- splitting and normalizing ---------------------------------------------------------


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pieces of every line, before trimming and lowercasing."""
    return _lines(spark, tables_dir).select("line_id", raw_pieces("words").alias("pieces"))


RAW_PIECES_SQL = f"SELECT line_id, {pieces_of('words')} AS pieces FROM text_lines"


def normalize_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw piece with the word it normalizes to."""
    pieces = _lines(spark, tables_dir).select(F.explode(raw_pieces("words")).alias("piece"))
    return pieces.distinct().select("piece", normalize_piece("piece").alias("word"))


PIECE_WORDS_SQL = f"""
SELECT piece, {word_of('piece')} AS word
FROM (SELECT DISTINCT unnest({pieces_of('words')}) AS piece FROM text_lines)
"""


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its 1-based place in the line."""
    return _line_tokens(spark, tables_dir, ["line_id"])


LINE_TOKENS_SQL = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM ({TEXT_LINE_TOKENS})"


def lateral_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner lateral join of each line with its tokens, written in Spark SQL."""
    view = temp_view(_lines(spark, tables_dir), "text_lines")
    return spark.sql(
        f"""
        SELECT t.line_id, t.source, x.word
        FROM {view} AS t,
             LATERAL (SELECT {NORMALIZE_SQL.format(piece='p')} AS word
                      FROM (SELECT explode({PIECES_SQL.format(text='t.words')}) AS p)) AS x
        """
    )


LATERAL_TOKENS_SQL = f"SELECT line_id, source, word FROM ({TEXT_LINE_TOKENS})"


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token mapped to a ``(word, 1)`` pair."""
    toks = _lines(spark, tables_dir).select(F.explode(tokens("words")).alias("word"))
    return toks.select("word", F.lit(1).cast("int").alias("one"))


WORD_PAIRS_SQL = f"SELECT word, CAST(1 AS INTEGER) AS one FROM ({TEXT_LINE_TOKENS})"


# --- projections, scans and unions -----------------------------------------------------


def project_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select, rename and derive columns through a derived table in Spark SQL.

    ``event_day`` is the UTC calendar day computed from epoch microseconds, so it does not
    depend on the session time zone.
    """
    view = temp_view(_lines(spark, tables_dir), "text_lines")
    return spark.sql(
        f"""
        SELECT line_id, source, text, event_day, n_chars
        FROM (
          SELECT line_id, source, words AS text,
                 date_from_unix_date(CAST(floor(unix_micros(event_ts) / 86400000000) AS INT)) AS event_day,
                 CAST(char_length(words) AS INT) AS n_chars
          FROM {view}
        ) AS projected
        """
    )


PROJECT_LINES_SQL = """
SELECT line_id, source, text, event_day, n_chars
FROM (SELECT line_id, source, words AS text,
             CAST(timezone('UTC', event_ts) AS DATE) AS event_day,
             CAST(length(words) AS INTEGER) AS n_chars
      FROM text_lines)
"""


def register_and_scan(spark: SparkSession, tables_dir: str, name: str = "text_lines_named") -> DataFrame:
    """Register the lines under ``name`` and read them back by that name."""
    _lines(spark, tables_dir).createOrReplaceTempView(name)
    return spark.table(name)


ALL_LINES_SQL = "SELECT line_id, source, event_ts, ingest_ts, words FROM text_lines"


def union_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All text of lines and kept word-file records in one bag (``UNION ALL``)."""
    lines = _lines(spark, tables_dir).select(
        F.lit("line").alias("origin"), F.col("line_id").alias("id"), F.col("words").alias("text")
    )
    records, _ = read_records(read_table(spark, tables_dir, "word_files"), WORD_FILE_FORMAT)
    files = records.select(F.lit("file").alias("origin"), F.col("file_id").alias("id"), F.col("words").alias("text"))
    return lines.unionByName(files)


UNION_TEXTS_SQL = f"""
SELECT 'line' AS origin, line_id AS id, words AS text FROM text_lines
UNION ALL
SELECT 'file' AS origin, file_id AS id, words AS text FROM ({WORD_FILE_RECORDS})
"""


# --- counts ------------------------------------------------------------------------------


def lines_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null lines per source."""
    return _lines(spark, tables_dir).groupBy("source").agg(F.count("words").alias("cnt"))


LINES_PER_SOURCE_SQL = "SELECT source, count(words) AS cnt FROM text_lines GROUP BY source"


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the lines, copies included."""
    return _lines(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


COUNT_LINES_SQL = "SELECT count(*) AS n FROM text_lines"


def line_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all lines (the batch form of the streaming result table)."""
    return word_counts(_lines(spark, tables_dir))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS cnt FROM ({TEXT_LINE_TOKENS}) GROUP BY word"


def most_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words, ties to the smaller word."""
    return top_words(line_word_counts(spark, tables_dir), 10)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNTS_SQL})
ORDER BY cnt DESC, word
LIMIT 10
"""


def source_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per source; partial aggregation spreads the hot source by word."""
    return count_words(_line_tokens(spark, tables_dir, ["source"]), by=["source"])


SOURCE_WORD_COUNTS_SQL = f"SELECT source, word, count(*) AS cnt FROM ({TEXT_LINE_TOKENS}) GROUP BY source, word"


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best tell each source apart from the others."""
    path = job_dir(spark, "source-keywords")
    # Read three times by the scores, so the lines are tokenized once and the counts stored.
    source_word_counts(spark, tables_dir).write.parquet(path)
    return keywords(spark.read.schema("source string, word string, cnt long").parquet(path), "source")


SOURCE_KEYWORDS_SQL = f"""
WITH c AS ({SOURCE_WORD_COUNTS_SQL}),
     d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
     s AS (SELECT source, word, cnt, cnt * ln((SELECT count(DISTINCT source) FROM c) / df) AS score
           FROM c JOIN d USING (word) WHERE df < (SELECT count(DISTINCT source) FROM c))
SELECT source, CAST(rank AS INTEGER) AS rank, word, cnt, score
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY round(score, 9) DESC, word) AS rank FROM s)
WHERE rank <= 10
"""


def word_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every word in the graph of which word follows which (PageRank)."""
    links = word_successors(read_table(spark, tables_dir, "text_lines")).selectExpr("word AS node", "next", "1D AS weight")
    ranks = page_rank(links, job_dir(spark, "word-ranks"))
    return ranks.selectExpr("node AS word", "CAST(out_weight AS bigint) AS followers", "score")


def formatted_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with their comma-separated and tuple renderings."""
    return format_counts(line_word_counts(spark, tables_dir))


FORMATTED_WORD_COUNTS_SQL = f"""
SELECT word, cnt, word || ',' || CAST(cnt AS VARCHAR) AS csv_text,
       '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS tuple_text
FROM ({WORD_COUNTS_SQL})
"""


def insert_word_counts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Insert word counts into a pre-declared ``(word, count)`` table, binding by position.

    The sink is an external Parquet table declared up front (by default under a fresh name
    and folder); ``insertInto`` binds the query's ``cnt`` column to the sink's ``count``
    column by position.
    """
    import uuid

    from riverbend.sources.sinks import declare_table, insert_by_position

    table = table or f"word_count_sink_{uuid.uuid4().hex[:8]}"
    declare_table(spark, table, "word STRING, count BIGINT")
    insert_by_position(line_word_counts(spark, tables_dir), table)
    return spark.table(table)


INSERTED_WORD_COUNTS_SQL = f"SELECT word, cnt AS count FROM ({WORD_COUNTS_SQL})"


# --- word files --------------------------------------------------------------------------


def _word_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_files")


def delimited_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Kept records of the word files under the '$'/'#' format with header and comments.

    Malformed records are stored in the folder ``quarantine`` (by default a fresh one).
    """
    records, rejected = read_records(_word_files(spark, tables_dir), WORD_FILE_FORMAT)
    store_quarantine(rejected, "delimited-records", quarantine)
    return records


DELIMITED_RECORDS_SQL = f"SELECT file_id, CAST(rec_no AS INTEGER) AS rec_no, words FROM ({WORD_FILE_RECORDS})"


def typed_records(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records bound by position to the one-field type, with only the two delimiters.

    Malformed records are stored in the folder ``quarantine`` (by default a fresh one).
    """
    records, rejected = read_records(_word_files(spark, tables_dir), TYPED_RECORD_FORMAT)
    store_quarantine(rejected, "typed-records", quarantine)
    return records


TYPED_RECORDS_SQL = """
SELECT file_id, CAST(rec_no AS INTEGER) AS rec_no, rec AS words
FROM (SELECT file_id, unnest(string_split(body, '$')) AS rec,
             generate_subscripts(string_split(body, '$'), 1) AS rec_no FROM word_files)
WHERE rec <> '' AND strpos(rec, '#') = 0
"""


def word_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file validation report of landed word files."""
    return validate_files(_word_files(spark, tables_dir), WORD_FILE_FORMAT)


WORD_FILE_REPORT_SQL = """
WITH r AS (
  SELECT file_id, path, rec, rec_no
  FROM (SELECT file_id, path, unnest(string_split(body, '$')) AS rec,
               generate_subscripts(string_split(body, '$'), 1) AS rec_no FROM word_files)
)
SELECT file_id, path,
       max(CASE WHEN rec_no = 1 THEN rec END) AS header,
       CAST(count(*) FILTER (WHERE rec_no > 1) AS INTEGER) AS records,
       CAST(count(*) FILTER (WHERE rec_no > 1 AND starts_with(rec, '%')) AS INTEGER) AS comments,
       CAST(count(*) FILTER (WHERE rec_no > 1 AND NOT starts_with(rec, '%') AND rec = '') AS INTEGER) AS empty,
       CAST(count(*) FILTER (WHERE rec_no > 1 AND NOT starts_with(rec, '%') AND rec <> ''
                              AND strpos(rec, '#') > 0) AS INTEGER) AS malformed,
       CAST(count(*) FILTER (WHERE rec_no > 1 AND NOT starts_with(rec, '%') AND rec <> ''
                              AND strpos(rec, '#') = 0) AS INTEGER) AS kept
FROM r GROUP BY file_id, path
"""


def file_record_tokens_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of kept word-file records through the tokenizer registered as a SQL function."""
    from riverbend.sources.table_functions import register_tokenizer

    records, _ = read_records(_word_files(spark, tables_dir), WORD_FILE_FORMAT)
    view = temp_view(records, "word_records")
    name = register_tokenizer(spark)
    return spark.sql(f"SELECT r.file_id, r.rec_no, t.word FROM {view} AS r, LATERAL {name}(r.words) AS t")


FILE_RECORD_TOKENS_SQL = f"SELECT file_id, CAST(rec_no AS INTEGER) AS rec_no, word FROM ({WORD_FILE_TOKENS})"
