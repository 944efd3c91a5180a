"""Event-time jobs over the text lines: windows, sessions, alerts, patterns and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.text import token_count
from riverbend.operators import event_time as et
from riverbend.operators.tokens import count_words, explode_tokens, rising_words
from riverbend.plans.duckdb_text import TEXT_LINE_TOKENS, pieces_of
from riverbend.session import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def hourly_lines_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and tokens per source in tumbling one-hour windows."""
    lines = _lines(spark, tables_dir).withColumn("_tokens", token_count("words"))
    return et.windowed_counts(
        lines, "event_ts", ["source"], aggs=[F.count(F.lit(1)).alias("lines"), F.sum("_tokens").alias("tokens")]
    )


HOURLY_LINES_TOKENS_SQL = f"""
SELECT source, date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, CAST(sum(coalesce(len({pieces_of('words')}), 0)) AS BIGINT) AS tokens
FROM text_lines WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
"""


def sliding_hour_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per source in one-hour windows starting every fifteen minutes."""
    return et.windowed_counts(_lines(spark, tables_dir), "event_ts", ["source"], slide="15 minutes")


SLIDING_HOUR_LINES_SQL = """
SELECT source, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS lines
FROM (SELECT source, time_bucket(INTERVAL 15 MINUTE, event_ts) - k * INTERVAL 15 MINUTE AS ws
      FROM text_lines, range(4) AS r(k) WHERE event_ts IS NOT NULL)
GROUP BY 1, 2, 3
"""


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per source closed by ten minutes without a line."""
    return et.sessions(_lines(spark, tables_dir), "source", "event_ts", "line_id", 10)


ACTIVITY_SESSIONS_SQL = """
WITH o AS (
  SELECT source, event_ts,
         lag(event_ts) OVER (PARTITION BY source ORDER BY event_ts, line_id) AS prev
  FROM text_lines WHERE event_ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ts >= prev + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY source ORDER BY event_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT source, min(event_ts) AS session_start, max(event_ts) + INTERVAL 10 MINUTE AS session_end, count(*) AS lines
FROM s GROUP BY source, sid
"""


def silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when a source has been silent for thirty minutes after a line."""
    return et.silence_alerts(_lines(spark, tables_dir), "source", "event_ts", "line_id", 30)


SILENCE_ALERTS_SQL = """
WITH o AS (
  SELECT source, event_ts,
         lead(event_ts) OVER (PARTITION BY source ORDER BY event_ts, line_id) AS nxt
  FROM text_lines WHERE event_ts IS NOT NULL
)
SELECT source, event_ts AS last_seen, event_ts + INTERVAL 30 MINUTE AS alert_at
FROM o, (SELECT max(event_ts) AS latest FROM text_lines)
WHERE (nxt IS NOT NULL AND nxt > event_ts + INTERVAL 30 MINUTE)
   OR (nxt IS NULL AND event_ts + INTERVAL 30 MINUTE <= latest)
"""


def long_empty_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, three consecutive lines: 10+ tokens, none, 10+ tokens, within six hours."""
    lines = _lines(spark, tables_dir).withColumn("n_tokens", token_count("words"))
    steps = [et.Step("n_tokens >= 10"), et.Step("n_tokens = 0"), et.Step("n_tokens >= 10")]
    found = et.match_steps(lines, "source", "event_ts", "line_id", steps, within_minutes=360)
    ids = [F.col(f"last_{i}").alias(f"{name}_line_id") for i, name in enumerate("abc")]
    return found.select("source", *ids, "start_ts", "end_ts")


LONG_EMPTY_LONG_SQL = f"""
WITH o AS (
  SELECT source, line_id, event_ts, coalesce(len({pieces_of('words')}), 0) AS n,
         lead(line_id, 1) OVER w AS b_id, lead(coalesce(len({pieces_of('words')}), 0), 1) OVER w AS b_n,
         lead(line_id, 2) OVER w AS c_id, lead(coalesce(len({pieces_of('words')}), 0), 2) OVER w AS c_n,
         lead(event_ts, 2) OVER w AS c_ts
  FROM text_lines WHERE event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY source ORDER BY event_ts, line_id)
)
SELECT source, line_id AS a_line_id, b_id AS b_line_id, c_id AS c_line_id, event_ts AS start_ts, c_ts AS end_ts
FROM o WHERE n >= 10 AND b_n = 0 AND c_n >= 10 AND c_ts <= event_ts + INTERVAL 6 HOUR
"""


def on_time_hourly_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly lines per source, dropping rows later than a ten-minute watermark in arrival order."""
    lines = _lines(spark, tables_dir).select("line_id", "source", "event_ts", "ingest_ts")
    marked = et.accepted_on_time(lines, ["ingest_ts", "line_id"], "event_ts", 10)
    return marked.where(~F.col("late")).groupBy("source", "window_start").agg(F.count(F.lit(1)).alias("lines"))


ON_TIME_HOURLY_LINES_SQL = """
WITH o AS (
  SELECT source, event_ts,
         max(event_ts) OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM text_lines WHERE event_ts IS NOT NULL
)
SELECT source, date_trunc('hour', event_ts) AS window_start, count(*) AS lines
FROM o
WHERE seen IS NULL OR date_trunc('hour', event_ts) + INTERVAL 1 HOUR > seen - INTERVAL 10 MINUTE
GROUP BY 1, 2
"""


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-hour event-time window."""
    toks = explode_tokens(_lines(spark, tables_dir).where(F.col("event_ts").isNotNull()), "words", ["event_ts"])
    toks = toks.withColumn("window_start", F.window("event_ts", et.HOUR).start)
    return count_words(toks, by=["window_start"])


HOURLY_WORD_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS window_start, word, count(*) AS cnt
FROM ({TEXT_LINE_TOKENS}) WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each UTC day whose share of all words rose most since the day before."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_ts") / 86400).cast("int")).alias("day")
    lines = _lines(spark, tables_dir).where(F.col("event_ts").isNotNull()).select(day, "words")
    totals = lines.groupBy("day").agg(F.sum(token_count("words")).alias("tokens")).where("tokens > 0")
    return rising_words(count_words(explode_tokens(lines, "words", ["day"]), by=["day"]), totals)


TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('day', event_ts) AS DATE) AS day, word, count(*) AS cnt
           FROM ({TEXT_LINE_TOKENS}) WHERE event_ts IS NOT NULL GROUP BY 1, 2),
     d AS (SELECT day, sum(cnt) AS tokens FROM c GROUP BY day),
     r AS (SELECT day, c.word, c.cnt, c.cnt / d.tokens - coalesce(b.cnt, 0) / e.tokens AS rise
           FROM c JOIN d USING (day) JOIN d AS e ON e.day = c.day - 1
           LEFT JOIN c AS b ON b.day = c.day - 1 AND b.word = c.word)
SELECT day, CAST(rank AS INTEGER) AS rank, word, cnt, rise
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(rise, 12) DESC, word) AS rank FROM r WHERE round(rise, 12) > 0)
WHERE rank <= 10
"""


def watermark_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source the smallest watermark delay at which its hourly counts lose at most one line in a hundred."""
    lines = _lines(spark, tables_dir).select("line_id", "source", "event_ts", "ingest_ts")
    return et.smallest_delay(lines, "source", ["ingest_ts", "line_id"], "event_ts")


# Tries every delay at which a source's number of dropped lines can change.
WATERMARK_DELAYS_SQL = """
WITH o AS (
  SELECT source, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS ends,
         max(event_ts) OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM text_lines WHERE event_ts IS NOT NULL
), tried AS (
  SELECT source, 0 AS m FROM o
  UNION SELECT source, (epoch_us(seen) - epoch_us(ends)) // 60000000 + 1 FROM o WHERE seen >= ends
), lost AS (
  SELECT t.source, t.m, count(*) AS lines,
         count(*) FILTER (o.ends <= o.seen - to_minutes(t.m)) AS dropped
  FROM tried AS t JOIN o ON o.source = t.source GROUP BY t.source, t.m
)
SELECT source, lines, m AS delay_minutes, dropped FROM lost WHERE dropped * 100 <= lines
QUALIFY row_number() OVER (PARTITION BY source ORDER BY m) = 1
"""


def purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's view, the clicks after it and the purchase they end in, within a day."""
    events = read_table(spark, tables_dir, "events").distinct()
    # Wall-clock timestamps without zone, read as UTC whatever the session zone is.
    events = events.withColumn("ts", F.from_utc_timestamp(F.col("ts").cast("timestamp"), F.current_timezone()))
    taking_part = events.where("event_type IN ('view', 'click', 'purchase') AND user_id IS NOT NULL")
    steps = [et.Step("event_type = 'view'"), et.Step("event_type = 'click'", repeat=True), et.Step("event_type = 'purchase'")]
    found = et.match_steps(taking_part, "user_id", "ts", "event_id", steps, within_minutes=24 * 60, order=["ts", "event_id", "event_type"])
    return found.select("user_id", F.col("first_0").alias("view_id"), F.col("last_2").alias("purchase_id"), F.col("rows_1").alias("clicks"), "start_ts", "end_ts")


PURCHASE_PATHS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE event_type IN ('view', 'click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL),
     o AS (SELECT *, row_number() OVER w AS r,
                  count(*) FILTER (event_type <> 'click') OVER (w ROWS UNBOUNDED PRECEDING) AS stop
           FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type)),
     s AS (SELECT * FROM o WHERE event_type <> 'click')
SELECT p.user_id, v.event_id AS view_id, p.event_id AS purchase_id, p.r - v.r - 1 AS clicks,
       CAST(v.ts AS TIMESTAMPTZ) AS start_ts, CAST(p.ts AS TIMESTAMPTZ) AS end_ts
FROM s AS p JOIN s AS v ON v.user_id = p.user_id AND v.stop = p.stop - 1
WHERE p.event_type = 'purchase' AND v.event_type = 'view' AND p.r > v.r + 1 AND p.ts <= v.ts + INTERVAL 24 HOUR
"""
