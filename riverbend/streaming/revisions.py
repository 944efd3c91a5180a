"""Hourly counts on a stream that are corrected for late rows instead of losing them.

A window's rows on time make up its first published count (revision 0). Every late row then
publishes the next revision, until the window has been closed for a day. The watermark only
grows, so no row on time comes after a late one of the same window.

Each micro-batch ``N`` writes, under ``batch_id=N`` and replacing a retried attempt:

* ``changes``: the changelog of the published counts, withdrawing the old one with each correction;
* ``windows``: the counts of all windows that may still change, the state of the next micro-batch;
* ``clock``: the largest event time so far and the number of rows dropped.

Input positions live in the stream's checkpoint, so a stopped stream goes on from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.event_time import MINUTE, closed_before_arrival
from riverbend.operators.ordering import keyed_running_total
from riverbend.session import job_dir
from riverbend.streaming.jobs import ARRIVAL, table_stream
from riverbend.streaming.runner import run_available
from riverbend.streaming.sinks import write_batch

LOG = logging.getLogger(__name__)

HOUR = 60 * MINUTE

_WINDOWS = "source string, hour long, on_time_before long, late_before long, on_time long, late long"
_CHANGES = "is_add boolean, source string, window_start timestamp, revision int, lines long, line_id long"
_CLOCK = "latest long, dropped long"


class RevisedHours:
    """Counts ``lines`` (``line_id, source, event_ts, ingest_ts``) per source and hour below the folder ``root``."""

    def __init__(self, root: str, delay_minutes: int = 10, correct_hours: int = 24):
        self.root, self.delay, self.correct = root, delay_minutes * MINUTE, correct_hours * HOUR

    def run(self, lines: DataFrame) -> None:
        """Count all available input, going on where an earlier run stopped."""
        writer = lines.writeStream.option("checkpointLocation", f"{self.root}/checkpoint")
        run_available(writer.foreachBatch(self.count))

    def count(self, df: DataFrame, batch_id: int) -> None:
        """Publish the first counts and the revisions that one micro-batch brings."""
        spark, seen = df.sparkSession, None
        if batch_id:
            seen = spark.read.schema(_CLOCK).parquet(f"{self.root}/clock/batch_id={batch_id - 1}").first()["latest"]
        # The literal is null before the first row with a time.
        marked = closed_before_arrival(df, ARRIVAL["text_lines"], "event_ts", seen_before=F.timestamp_micros(F.lit(seen).cast("long")))
        behind = F.coalesce(F.col("closed_for") - self.delay, F.lit(-1))
        marked = marked.withColumn("hour", F.unix_micros("window_start")).withColumn("behind", behind)
        late = F.col("behind").between(0, self.correct)

        new = marked.groupBy("source", "hour").agg(F.count_if(F.col("behind") < 0).alias("on_time"), F.count_if(late).alias("late"))
        windows = new.selectExpr("source", "hour", "0L AS on_time_before", "0L AS late_before", "on_time", "late")
        if seen is not None:
            stored = spark.read.schema(_WINDOWS).parquet(f"{self.root}/windows/batch_id={batch_id - 1}")
            # Later rows of older windows are all dropped.
            stored = stored.where(F.col("hour") >= seen - self.delay - self.correct - HOUR)
            windows = windows.union(stored.selectExpr("source", "hour", "on_time_before + on_time", "late_before + late", "0L", "0L"))
        sums = [F.sum(c).alias(c) for c in ("on_time_before", "late_before", "on_time", "late")]
        write_batch(windows.groupBy("source", "hour").agg(*sums), f"{self.root}/windows", batch_id)
        windows = spark.read.schema(_WINDOWS).parquet(f"{self.root}/windows/batch_id={batch_id}")

        first = windows.where("on_time > 0").selectExpr(
            "source", "hour", "0L AS revision", "on_time_before + on_time AS lines", "on_time_before AS old", "CAST(null AS long) AS line_id"
        )
        # Numbered in order of arrival; a minute's late rows of one window share a task.
        numbered = keyed_running_total(marked.where(late), ["source", "hour"], ARRIVAL["text_lines"], F.lit(1),
                                       F.floor(F.unix_seconds("ingest_ts") / 60), out="nth")
        corrected = numbered.join(windows.where("late > 0"), ["source", "hour"]).selectExpr(
            "source", "hour", "late_before + nth AS revision", "on_time_before + on_time + late_before + nth AS lines",
            "on_time_before + on_time + late_before + nth - 1 AS old", "line_id"
        )
        withdrawn = "named_struct('is_add', false, 'revision', null, 'lines', old, 'line_id', null)"
        published = "named_struct('is_add', true, 'revision', CAST(revision AS int), 'lines', lines, 'line_id', line_id)"
        changes = first.union(corrected).selectExpr(
            "source", "timestamp_micros(hour) AS window_start", f"inline(if(old > 0, array({withdrawn}, {published}), array({published})))"
        )
        write_batch(changes, f"{self.root}/changes", batch_id)
        clock = marked.agg(F.greatest(F.max(F.unix_micros("event_ts")), F.lit(seen).cast("long")).alias("latest"),
                           F.count_if(F.col("behind") > self.correct).alias("dropped"))
        write_batch(clock, f"{self.root}/clock", batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The changelog of published counts; folded over ``source, window_start, lines`` it gives the current ones."""
        return spark.read.schema(_CHANGES).parquet(f"{self.root}/changes")

    def revisions(self, spark: SparkSession) -> DataFrame:
        """``source, window_start, revision, lines, line_id``: each revision with its final count."""
        added = self.changes(spark).where("is_add").groupBy("source", "window_start", "revision")
        return added.agg(F.max("lines").alias("lines"), F.max("line_id").alias("line_id"))

    def dropped(self, spark: SparkSession) -> int:
        """Rows that came too late even for a correction."""
        return spark.read.schema(_CLOCK).parquet(f"{self.root}/clock").agg(F.sum("dropped")).first()[0] or 0


def hourly_count_revisions(spark: SparkSession, tables_dir: str, replay_files: int | None = None) -> DataFrame:
    """Hourly lines per source, corrected line by line for those up to a day late."""
    hours = RevisedHours(job_dir(spark, "hourly-revisions"))
    hours.run(table_stream(spark, tables_dir, "text_lines", replay_files).select("line_id", "source", "event_ts", "ingest_ts"))
    LOG.info("lines more than a day late, dropped: %d; published changes: %s/changes", hours.dropped(spark), hours.root)
    return hours.revisions(spark)


HOURLY_COUNT_REVISIONS_SQL = """
WITH o AS (
  SELECT source, line_id, ingest_ts, date_trunc('hour', event_ts) AS window_start,
         max(event_ts) OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
  FROM text_lines WHERE event_ts IS NOT NULL
), m AS (
  SELECT *, watermark IS NOT NULL AND window_start + INTERVAL 1 HOUR <= watermark AS late FROM o
), c AS (SELECT source, window_start, count(*) AS lines FROM m WHERE NOT late GROUP BY ALL),
l AS (
  SELECT source, window_start, line_id,
         row_number() OVER (PARTITION BY source, window_start ORDER BY ingest_ts, line_id) AS revision
  FROM m WHERE late AND window_start + INTERVAL 25 HOUR >= watermark
)
SELECT source, window_start, 0 AS revision, lines, CAST(NULL AS BIGINT) AS line_id FROM c
UNION ALL
SELECT source, window_start, CAST(revision AS INTEGER), revision + coalesce(lines, 0), line_id
FROM l LEFT JOIN c USING (source, window_start)
"""
