"""Structured Streaming jobs. Each runs its stream to the end of the available input and
returns the batch content of its sink, so the same function serves a scheduled run and a
check of the final result.

Every job takes ``(spark, tables_dir)`` plus ``replay_files``: with it, the input table is
first cut into that many ranges along its arrival order and replayed one range per
micro-batch, which is how a backfill of stored history runs; without it the stream reads the
table's files as they are.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.event_time import accepted_on_time
from riverbend.operators.ordering import DEFAULT_CHUNK_ROWS, keyed_running_total
from riverbend.operators.tokens import explode_tokens, word_counts
from riverbend.plans.duckdb_text import TEXT_LINE_TOKENS
from riverbend.session import TABLE_SCHEMAS, job_dir, parallelism, read_table, read_table_stream
from riverbend.streaming.runner import read_back, run_available, stage_replay
from riverbend.streaming.sinks import RetractSink, RunningTotals, UpsertSink, write_batch

LOG = logging.getLogger(__name__)

# Micro-batches between sink snapshots.
COMPACT_EVERY = 10

ARRIVAL = {"text_lines": ["ingest_ts", "line_id"], "number_lists": ["list_id", "pos", "num_id"],
           "retract_messages": ["batch_id", "seq", "msg_id"],
           # Events carry no time of arrival; in order of event time, none is late.
           "events": ["ts", "event_id"]}


def table_stream(spark: SparkSession, tables_dir: str, name: str, replay_files: int | None = None) -> DataFrame:
    """The table as a stream, optionally replayed in ``replay_files`` micro-batches in arrival order."""
    if replay_files:
        path, files = stage_replay(spark, tables_dir, name, ARRIVAL[name], replay_files)
        return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", files).parquet(path)
    return read_table_stream(spark, tables_dir, name)


def _checkpointed(df: DataFrame, job: str):
    root = job_dir(spark_of(df), job)
    return root, df.writeStream.option("checkpointLocation", f"{root}/checkpoint")


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


# --- grouped results kept up to date ---------------------------------------------------


def lines_per_source(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Rows per source, updated every micro-batch into an upsert table (state never expires)."""
    counts = table_stream(spark, tables_dir, "text_lines", replay_files).groupBy("source").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    root, writer = _checkpointed(counts, "lines-per-source")
    sink = UpsertSink(f"{root}/table", ["source"], compact_every=COMPACT_EVERY)
    run_available(writer.outputMode("update").foreachBatch(sink.write))
    return sink.read(spark)


def word_count_table(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Word counts of the streamed lines in a result table updated every micro-batch."""
    counts = word_counts(table_stream(spark, tables_dir, "text_lines", replay_files))
    root, writer = _checkpointed(counts, "word-count-table")
    sink = UpsertSink(f"{root}/table", ["word"], compact_every=COMPACT_EVERY)
    run_available(writer.outputMode("update").foreachBatch(sink.write))
    return sink.read(spark)


# --- append-only outputs ---------------------------------------------------------------


def _append(df: DataFrame, job: str) -> DataFrame:
    root, writer = _checkpointed(df, job)
    run_available(writer.outputMode("append").format("parquet").option("path", f"{root}/out"))
    return read_back(spark_of(df), f"{root}/out")


def token_rows(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Tokens of the streamed lines appended to a checkpointed file sink (retries add nothing)."""
    toks = explode_tokens(table_stream(spark, tables_dir, "text_lines", replay_files), "words", ["line_id"])
    return _append(toks, "token-rows")


def distinct_lines(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Each line id once: repeated deliveries are dropped against the ids seen so far."""
    lines = table_stream(spark, tables_dir, "text_lines", replay_files).dropDuplicates(["line_id"])
    return _append(lines, "distinct-lines")


def rolling_word_counts(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """One row per token occurrence with the word's count so far, never withdrawn."""
    root = _run_word_count_stream(spark, tables_dir, replay_files, "rolling-word-counts")
    return spark.read.parquet(f"{root}/rolling").select("line_id", "pos", "word", "cnt")


def rolling_list_sums(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Per list, one output per arriving number with the list's running total."""
    nums = table_stream(spark, tables_dir, "number_lists", replay_files)
    root, writer = _checkpointed(nums, "rolling-list-sums")
    totals = RunningTotals(f"{root}/state", "list_id", COMPACT_EVERY)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        # Cut into chunks of places, so a list with most of the rows is spread over tasks.
        summed = keyed_running_total(df, ["list_id"], ["pos", "num_id"], "n", F.floor(F.col("pos") / DEFAULT_CHUNK_ROWS))
        summed = summed.join(totals.before(spark, batch_id), "list_id", "left")
        running = (F.col("running") + F.coalesce("total", F.lit(0))).alias("running")
        write_batch(summed.select("num_id", "list_id", "pos", running), f"{root}/sums", batch_id)
        totals.add(df.groupBy("list_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")), batch_id)

    run_available(writer.foreachBatch(per_batch))
    return spark.read.schema("num_id long, list_id long, pos int, running long").parquet(f"{root}/sums").drop("batch_id")


# --- stream-stream join ----------------------------------------------------------------


def _utc(ts: str):
    # Wall-clock timestamps without zone, read as UTC whatever the session zone is.
    return F.from_utc_timestamp(F.col(ts).cast("timestamp"), F.current_timezone())


def click_purchase_pairs(spark: SparkSession, tables_dir: str, replay_files: int | None = None,
                         within: str = "1 hour") -> DataFrame:
    """Clicks joined to purchases of the same user made at most ``within`` after the click.

    Both sides carry watermarks and the join has a time range, so Spark can drop state older
    than the interval instead of keeping every click.
    """
    events = table_stream(spark, tables_dir, "events", replay_files).withColumn("ts", _utc("ts"))
    clicks = events.where(F.col("event_type") == "click").select(
        F.col("event_id").alias("click_id"), F.col("user_id").alias("click_user"), F.col("ts").alias("click_ts")
    ).withWatermark("click_ts", within)
    buys = events.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_id"), F.col("user_id").alias("buy_user"), F.col("ts").alias("purchase_ts")
    ).withWatermark("purchase_ts", within)
    joined = clicks.join(
        buys,
        (F.col("click_user") == F.col("buy_user"))
        & (F.col("purchase_ts") >= F.col("click_ts"))
        & (F.col("purchase_ts") <= F.col("click_ts") + F.expr(f"INTERVAL {within}")),
    )
    pairs = joined.select("click_id", "purchase_id", F.col("click_user").alias("user_id"), "click_ts", "purchase_ts")
    return _append(pairs, "click-purchase")


# --- changelog sinks -------------------------------------------------------------------


def upserted_word_counts(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Apply received word-count messages as upserts and deletes by word; latest value per word.

    Each micro-batch stores, per word, its last message in ``(seq, is_add, msg_id)`` order.
    Reading keeps the last of those over all batches and drops words whose last message is a
    withdrawal. A redelivered message carries the same order values, so it changes nothing.
    """
    msgs = table_stream(spark, tables_dir, "retract_messages", replay_files)
    order = ["seq", "is_add", "msg_id"]

    def per_batch(df: DataFrame, batch_id: int) -> None:
        last = df.groupBy("word").agg(
            F.max_by(F.struct("seq", "is_add", "msg_id", "cnt"), F.struct(*order)).alias("m")
        )
        write_batch(last.select("word", "m.seq", "m.is_add", "m.msg_id", "m.cnt"), root_table, batch_id)

    root, writer = _checkpointed(msgs, "upsert-sink")
    root_table = f"{root}/table"
    run_available(writer.foreachBatch(per_batch))
    latest = UpsertSink(root_table, ["word"], order).read(spark)
    return latest.where(F.col("is_add")).select("word", "cnt")


def retracted_word_counts(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Store signed counts per micro-batch (redelivered messages dropped by id) and fold on read."""
    msgs = table_stream(spark, tables_dir, "retract_messages", replay_files).dropDuplicates(["msg_id"])
    root, writer = _checkpointed(msgs, "retract-sink")
    sink = RetractSink(f"{root}/table", ["word", "cnt"], compact_every=COMPACT_EVERY)
    run_available(writer.foreachBatch(sink.write))
    return sink.read(spark)


def _run_word_count_stream(spark: SparkSession, tables_dir: str, replay_files: int | None, job: str,
                           with_changes: bool = False) -> str:
    """Run the per-token word count stream; returns the folder holding its outputs.

    Per micro-batch ``N`` it writes, each under ``batch_id=N`` and replacing a retried attempt:

    * ``rolling``: every token with its ``seq`` (place in arrival order over the whole
      stream) and ``cnt`` (occurrences of its word so far);
    * ``changes`` (only ``with_changes``): the changelog a retract sink receives -- for each
      token a withdrawal of the old count (unless it is the word's first) and an addition of
      the new one;
    * ``state``: the counts of the words that the batch changed, and ``tokens``: tokens so far;
    * every :data:`COMPACT_EVERY` batches, ``snapshots``: the count of every word.

    The counts before a batch are those of the last snapshot before it and of the changes since,
    so a batch costs what it changes and a retried one recomputes the same output. Within a batch
    the occurrence numbers come from a chunked running count, which keeps hot words from landing
    in one task.
    """
    from riverbend.plans.changelog_jobs import arrival_tokens

    lines = table_stream(spark, tables_dir, "text_lines", replay_files)
    root, writer = _checkpointed(lines, job)

    def previous_state(batch_id: int) -> tuple[DataFrame | None, int]:
        if batch_id == 0:
            return None, 0
        # Every batch stores its state, so a later one that cannot read it has to fail.
        stored = spark.read.parquet(f"{root}/tokens").where(F.col("batch_id") < batch_id)
        last = stored.agg(F.max("batch_id")).first()[0]
        total = stored.where(F.col("batch_id") == last).first()["total"]
        return counts_after(batch_id - 1, batch_id // COMPACT_EVERY * COMPACT_EVERY - 1), int(total)

    def counts_after(batch_id: int, snapshot: int) -> DataFrame:
        """Counts of all words after a batch, from the ``snapshot`` before it (below 0: none) and the changes since.

        Counts only grow, so a word's largest count is its latest.
        """
        stored = spark.read.schema(state_schema).parquet(f"{root}/state").where(F.col("batch_id").between(snapshot + 1, batch_id))
        if snapshot >= 0:
            stored = stored.unionByName(spark.read.schema(state_schema).parquet(f"{root}/snapshots").where(F.col("batch_id") == snapshot))
        return stored.groupBy("word").agg(F.max("cnt").alias("cnt"))

    state_schema = "word string, cnt long, batch_id long"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        counts_before, tokens_before = previous_state(batch_id)
        toks = arrival_tokens(df).withColumn("seq", F.col("seq") + tokens_before)
        ranked = keyed_running_total(toks, ["word"], ["seq"], F.lit(1), F.floor(F.col("seq") / DEFAULT_CHUNK_ROWS),
                                     out="k")
        if counts_before is not None:
            base = counts_before.select("word", F.col("cnt").alias("_base"))
            ranked = ranked.join(base, "word", "left")
            cnt = F.col("k") + F.coalesce(F.col("_base"), F.lit(0))
        else:
            cnt = F.col("k")
        # Written once, then read back: the stored batch feeds the changelog and the state.
        write_batch(ranked.select("line_id", "pos", "word", "seq", cnt.cast("long").alias("cnt")),
                    f"{root}/rolling", batch_id)
        rolling = spark.read.parquet(f"{root}/rolling/batch_id={batch_id}")
        if with_changes:
            add = F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("c"))
            withdraw = F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).alias("c"))
            msgs = F.when(F.col("cnt") == 1, F.array(add)).otherwise(F.array(withdraw, add))
            changes = rolling.select("seq", "word", F.explode(msgs).alias("m")).select(
                F.col("m.is_add").alias("is_add"), "seq", "word", F.col("m.c").alias("cnt")
            )
            write_batch(changes, f"{root}/changes", batch_id)
        write_batch(rolling.groupBy("word").agg(F.max("cnt").alias("cnt")), f"{root}/state", batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            write_batch(counts_after(batch_id, batch_id - COMPACT_EVERY), f"{root}/snapshots", batch_id)
        total = tokens_before + rolling.count()
        write_batch(spark.createDataFrame([(total,)], "total long"), f"{root}/tokens", batch_id)

    run_available(writer.foreachBatch(per_batch))
    return root


def changelog_stream(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """The word-count changelog emitted while lines stream in (see :func:`_run_word_count_stream`)."""
    root = _run_word_count_stream(spark, tables_dir, replay_files, "changelog-stream", with_changes=True)
    return spark.read.parquet(f"{root}/changes").select("is_add", "seq", "word", "cnt")


# --- stop and resume -------------------------------------------------------------------


def resumed_word_counts(spark: SparkSession, tables_dir: str, replay_files: int = 4) -> DataFrame:
    """Word counts over distinct line ids, stopped after the first of ``replay_files`` micro-batches and resumed.

    Offsets, the seen line ids and the counts live in the checkpoint; the sink stores each
    batch under its id, so a batch replayed after the restart overwrites itself.
    """
    root = job_dir(spark, "resumed-word-counts")
    # Order does not matter here, so one parallel write stages the input; a micro-batch reads one file per core.
    per_trigger = parallelism(spark)
    read_table(spark, tables_dir, "text_lines").repartition(replay_files * per_trigger).write.parquet(f"{root}/input")
    staged = spark.readStream.schema(TABLE_SCHEMAS["text_lines"]).option("maxFilesPerTrigger", per_trigger)
    counts = word_counts(staged.parquet(f"{root}/input").dropDuplicates(["line_id"]))
    sink = UpsertSink(f"{root}/table", ["word"])

    def writer():
        return (counts.writeStream.option("checkpointLocation", f"{root}/checkpoint")
                .outputMode("update").foreachBatch(sink.write))

    first = writer().trigger(processingTime="0 seconds").start()
    while first.lastProgress is None and first.isActive and first.exception() is None:
        time.sleep(0.2)
    first.stop()
    run_available(writer())
    return sink.read(spark)


def silence_alerts(spark: SparkSession, tables_dir: str, replay_files: int | None = None,
                   timeout_minutes: int = 30) -> DataFrame:
    """Alerts for sources silent for ``timeout_minutes`` after a line, kept up to date on a stream.

    The state holds, per source, its stretches of activity without a longer silence. Each
    ends with an alert once the stream's event time has passed its timer. A line that arrives
    late extends, joins or splits off stretches, which withdraws or moves alerts already sent,
    so no line is dropped and the result does not depend on the order of arrival.
    """
    lines = table_stream(spark, tables_dir, "text_lines", replay_files).where(F.col("event_ts").isNotNull())
    # Sessions that only touch are merged, so a line exactly at the timer still prevents the alert.
    stretch = F.session_window("event_ts", f"{timeout_minutes} minutes")
    active = lines.groupBy("source", stretch.alias("w")).agg(F.max("event_ts").alias("last_seen")).select("source", "last_seen")
    root, writer = _checkpointed(active, "silence-alerts")

    def replace(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{root}/stretches", batch_id)
        ran.append(batch_id)

    ran: list[int] = []
    merge_first = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge_first)
    # Lines become stretches before the shuffle, so a busy source sends few rows to its task.
    spark.conf.set(merge_first, "true")
    try:
        run_available(writer.outputMode("complete").foreachBatch(replace))
    finally:
        spark.conf.set(merge_first, before)
    stored = spark.read.schema("source string, last_seen timestamp").parquet(f"{root}/stretches/batch_id={max(ran)}")
    alert_at = F.col("last_seen") + F.expr(f"INTERVAL {timeout_minutes} MINUTES")
    latest = stored.agg(F.max("last_seen").alias("latest"))  # one row
    return stored.crossJoin(F.broadcast(latest)).where(alert_at <= F.col("latest")).select(
        "source", "last_seen", alert_at.alias("alert_at")
    )


def _hourly_lines_by_lateness(spark: SparkSession, tables_dir: str, replay_files: int | None,
                              delay_minutes: int = 10) -> DataFrame:
    """``source, window_start, lines, late_lines`` of a stream whose rows may be ``delay_minutes`` late.

    The watermark moves with every row, in arrival order. Each micro-batch goes on from the
    largest event time of the earlier ones, which is stored under the batch's id like its
    counts, so a repeated batch gives the same result.
    """
    lines = table_stream(spark, tables_dir, "text_lines", replay_files).select("line_id", "source", "event_ts", "ingest_ts")
    root, writer = _checkpointed(lines, "hourly-lateness")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        seen = None
        if batch_id:
            earlier = spark.read.parquet(f"{root}/seen").where(F.col("batch_id") < batch_id)
            seen = F.timestamp_micros(F.lit(earlier.agg(F.max("latest")).first()[0]).cast("long"))
        marked = accepted_on_time(df, ARRIVAL["text_lines"], "event_ts", delay_minutes, seen_before=seen)
        counts = marked.groupBy("source", "window_start").agg(
            F.count_if(~F.col("late")).alias("lines"), F.count_if("late").alias("late_lines")
        )
        write_batch(counts, f"{root}/counts", batch_id)
        write_batch(marked.agg(F.max(F.unix_micros("event_ts")).alias("latest")), f"{root}/seen", batch_id)

    run_available(writer.foreachBatch(per_batch))
    stored = spark.read.schema("source string, window_start timestamp, lines long, late_lines long").parquet(f"{root}/counts")
    return stored.groupBy("source", "window_start").agg(F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))


def on_time_hourly_lines(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Hourly lines per source on a stream, without rows whose window the ten-minute watermark has closed."""
    counts = _hourly_lines_by_lateness(spark, tables_dir, replay_files)
    return counts.where("lines > 0").select("source", "window_start", "lines")


def late_hourly_lines(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """How many lines the ten-minute watermark drops, per source and hour."""
    counts = _hourly_lines_by_lateness(spark, tables_dir, replay_files)
    return counts.where("late_lines > 0").select("source", "window_start", F.col("late_lines").alias("dropped"))


def watermarked_hourly_lines(spark: SparkSession, tables_dir: str, replay_files: int | None = None,
                             delay: str = "10 minutes") -> tuple[DataFrame, int]:
    """Hourly lines per source on a stream with an event-time watermark of ``delay``.

    Spark moves the watermark once per micro-batch, from the largest event time seen so far,
    and drops rows whose window has already closed. Returns the final upsert table
    (``source, window_start, lines``) and the number of rows the watermark dropped: those of
    the table that no window counts.
    """
    lines = table_stream(spark, tables_dir, "text_lines", replay_files).where(F.col("event_ts").isNotNull())
    counts = (
        lines.withWatermark("event_ts", delay)
        .groupBy("source", F.window("event_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("source", F.col("w.start").alias("window_start"), "lines")
    )
    root, writer = _checkpointed(counts, "watermarked-hourly")
    sink = UpsertSink(f"{root}/table", ["source", "window_start"])
    run_available(writer.outputMode("update").foreachBatch(sink.write))
    # Spark's own metric counts groups, not rows, and keeps only the last micro-batches.
    arrived = read_table(spark, tables_dir, "text_lines").where(F.col("event_ts").isNotNull()).count()
    accepted = sink.read(spark)
    return accepted, arrived - (accepted.agg(F.sum("lines")).first()[0] or 0)


def watermarked_hourly_line_counts(spark: SparkSession, tables_dir: str,
                                   replay_files: int | None = 32) -> DataFrame:
    """The accepted hourly counts of :func:`watermarked_hourly_lines`; the drop count is logged.

    The table is replayed in arrival order in many micro-batches: rows are late by the
    watermark that stood two micro-batches before, so with a few large ones none would be.
    """
    accepted, dropped = watermarked_hourly_lines(spark, tables_dir, replay_files)
    LOG.info("rows dropped by the ten-minute watermark: %d", dropped)
    return accepted


def named_stream_scan(spark: SparkSession, tables_dir: str, name: str = "text_lines_stream") -> DataFrame:
    """Register the streamed lines under a name, scan that name, and store what arrives."""
    table_stream(spark, tables_dir, "text_lines").createOrReplaceTempView(name)
    return _append(spark.table(name), "named-stream")


# DuckDB statements of the final content of the streams above.
LINES_PER_SOURCE_SQL = "SELECT source, count(*) AS cnt FROM text_lines GROUP BY source"
DISTINCT_LINES_SQL = "SELECT DISTINCT line_id, source, event_ts, ingest_ts, words FROM text_lines"
CLICK_PURCHASE_PAIRS_SQL = """
SELECT c.event_id AS click_id, p.event_id AS purchase_id, c.user_id,
       timezone('UTC', c.ts) AS click_ts, timezone('UTC', p.ts) AS purchase_ts
FROM events AS c JOIN events AS p ON c.user_id = p.user_id
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
  AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR
"""
LATE_HOURLY_LINES_SQL = """
WITH o AS (
  SELECT source, event_ts,
         max(event_ts) OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM text_lines WHERE event_ts IS NOT NULL
)
SELECT source, date_trunc('hour', event_ts) AS window_start, count(*) AS dropped
FROM o WHERE date_trunc('hour', event_ts) + INTERVAL 1 HOUR <= seen - INTERVAL 10 MINUTE
GROUP BY 1, 2
"""
UPSERTED_WORD_COUNTS_SQL = """
SELECT word, cnt FROM (
  SELECT word, cnt, is_add,
         row_number() OVER (PARTITION BY word ORDER BY seq DESC, is_add DESC, msg_id DESC) AS r
  FROM (SELECT DISTINCT * FROM retract_messages))
WHERE r = 1 AND is_add
"""
RETRACTED_WORD_COUNTS_SQL = """
WITH net AS (
  SELECT word, cnt, CAST(sum(CASE WHEN is_add THEN 1 ELSE -1 END) AS BIGINT) AS net
  FROM (SELECT DISTINCT * FROM retract_messages) GROUP BY word, cnt
)
SELECT word, cnt FROM net, range(net) AS r(i) WHERE net > 0
"""
DISTINCT_LINE_WORD_COUNTS_SQL = (
    "SELECT word, count(*) AS cnt FROM ("
    + TEXT_LINE_TOKENS.replace("FROM text_lines", "FROM (SELECT DISTINCT * FROM text_lines)")
    + ") GROUP BY word"
)
