"""Batch changelog jobs: emitting the word-count changelog and folding received ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.text import token_count
from riverbend.operators.changelog import emit_changelog, fold_changelog, lost_messages, value_history
from riverbend.operators.ordering import global_offsets
from riverbend.operators.tokens import explode_tokens
from riverbend.plans.duckdb_text import pieces_of, word_of
from riverbend.session import job_dir, read_table


LOG = logging.getLogger(__name__)


def fold_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the retract messages exactly as received (copies count again)."""
    messages = read_table(spark, tables_dir, "retract_messages")
    return fold_changelog(messages, ["word", "cnt"])


FOLD_RECEIVED_SQL = """
WITH net AS (
  SELECT word, cnt, CAST(sum(CASE WHEN is_add THEN 1 ELSE -1 END) AS BIGINT) AS net
  FROM retract_messages GROUP BY word, cnt
)
SELECT word, cnt FROM net, range(net) AS r(i) WHERE net > 0
"""


def repaired_changelog(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The messages that never reached the sink, found through their partners.

    The word counts of the completed changelog are written to the new folder ``table`` (by default
    one below the shared checkpoint folder).
    """
    messages, columns = read_table(spark, tables_dir, "retract_messages"), ["seq", "is_add", "word", "cnt"]
    path = job_dir(spark, "changelog-repair")
    # Written once: the lost messages are both the result and a part of the table.
    lost_messages(messages).select(columns).write.parquet(f"{path}/lost")
    lost = spark.read.schema("seq long, is_add boolean, word string, cnt long").parquet(f"{path}/lost")
    complete = messages.dropDuplicates(["msg_id"]).select(columns).union(lost)
    fold_changelog(complete, ["word", "cnt"]).write.parquet(table or f"{path}/table")
    LOG.info("the word counts of the completed changelog are in %s", table or f"{path}/table")
    return lost


LOST_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT seq, is_add, word, cnt FROM retract_messages)
SELECT a.seq, NOT a.is_add AS is_add, a.word, CASE WHEN a.is_add THEN a.cnt - 1 ELSE a.cnt + 1 END AS cnt
FROM m AS a LEFT JOIN m AS b
  ON b.seq = a.seq AND b.is_add <> a.is_add AND b.word IS NOT DISTINCT FROM a.word
 AND b.cnt = CASE WHEN a.is_add THEN a.cnt - 1 ELSE a.cnt + 1 END
WHERE b.seq IS NULL AND NOT (a.is_add AND a.cnt <= 1)
"""


def word_count_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every word's counts with the input positions between which they held.

    The versioned table is written to the new folder ``table`` (by default one below the shared
    checkpoint folder); ``values_as_of`` reads the counts of any position from it.
    """
    path = table or job_dir(spark, "word-count-history")
    # Sorted by position, so a read as of an early one skips the row groups that began later.
    value_history(read_table(spark, tables_dir, "retract_messages")).sortWithinPartitions("valid_from").write.parquet(path)
    LOG.info("the versioned word counts are in %s", path)
    return spark.read.schema("word string, cnt long, valid_from long, valid_to long").parquet(path)


WORD_COUNT_HISTORY_SQL = """
WITH last AS (
  SELECT word, seq, is_add, cnt FROM retract_messages
  QUALIFY row_number() OVER (PARTITION BY word, seq ORDER BY is_add DESC, msg_id DESC) = 1
), placed AS (SELECT *, lead(seq) OVER (PARTITION BY word ORDER BY seq) AS valid_to FROM last)
SELECT word, cnt, seq AS valid_from, valid_to FROM placed WHERE is_add
"""


def arrival_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of the lines numbered ``seq`` = 1, 2, ... in arrival order.

    Arrival order is ``ingest_ts``, then ``line_id``, then token position. Each line gets
    the number of tokens before it through a distributed prefix sum over lines; its tokens
    then number themselves, so the token table is never globally sorted.
    """
    counted = lines.select("line_id", "ingest_ts", "words", token_count("words").alias("n_tokens"))
    counted = counted.where(F.col("n_tokens") > 0)
    numbered = global_offsets(counted, ["ingest_ts", "line_id"], "n_tokens", out="before")
    toks = explode_tokens(numbered, "words", ["line_id", "before"])
    return toks.select("line_id", "pos", "word", (F.col("before") + F.col("pos")).alias("seq"))


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog a retract sink receives while words of the lines are counted."""
    toks = arrival_tokens(read_table(spark, tables_dir, "text_lines"))
    return emit_changelog(toks.select("seq", "word"))


# DuckDB: tokens numbered in arrival order; each copy of a line gets its own place.
ARRIVAL_TOKENS_SQL = f"""
WITH lines AS (
  SELECT line_id, ingest_ts, words, coalesce(len({pieces_of('words')}), 0) AS n_tokens
  FROM text_lines
), placed AS (
  SELECT *, coalesce(sum(n_tokens) OVER (ORDER BY ingest_ts, line_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM lines WHERE n_tokens > 0
)
SELECT line_id, pos, before + pos AS seq, {word_of('piece')} AS word
FROM (SELECT line_id, before, unnest({pieces_of('words')}) AS piece,
             generate_subscripts({pieces_of('words')}, 1) AS pos FROM placed)
"""

WORD_COUNT_CHANGELOG_SQL = f"""
WITH k AS (
  SELECT seq, word, row_number() OVER (PARTITION BY word ORDER BY seq) AS k FROM ({ARRIVAL_TOKENS_SQL})
)
SELECT true AS is_add, CAST(seq AS BIGINT) AS seq, word, CAST(k AS BIGINT) AS cnt FROM k
UNION ALL
SELECT false AS is_add, CAST(seq AS BIGINT) AS seq, word, CAST(k - 1 AS BIGINT) AS cnt FROM k WHERE k > 1
"""


# DuckDB: each token with the number of occurrences of its word up to it in arrival order.
ROLLING_WORD_COUNTS_SQL = f"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY seq) AS BIGINT) AS cnt
FROM ({ARRIVAL_TOKENS_SQL})
"""
