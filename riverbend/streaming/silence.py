"""Silence alerts from per-key state and event-time timers, correct however late rows arrive.

Time is cut into slots as long as the timeout. Rows of one slot are never a timeout apart, so a
key's state needs only the first and last time of each slot, and the row that could disprove the
alert of a slot lies in the next one. Rows are reduced to slots before they are shuffled, so a
busy key sends few rows to the task that holds its state.

The state keeps slots in pages and reads or writes a page at once: every access costs a message to
the state store. The last row of a slot is due for an alert once the stream's clock (the largest event
time so far) has passed its timeout. Each page has a timer for the alert due next. When it fires,
the alerts that are due are sent, where no later row has come within the timeout. A late row that
disproves an alert already sent withdraws it. Slots carry no event time of their own for Spark
to compare with the watermark, so none is ever dropped; separate rows move the clock.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from riverbend.operators import event_time as et
from riverbend.session import job_dir, read_table
from riverbend.streaming.jobs import table_stream
from riverbend.streaming.runner import run_available
from riverbend.streaming.sinks import write_batch

LOG = logging.getLogger(__name__)

# The state's code travels by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLOTS = "key string, slot long, first long, last long, clock timestamp"
_CHANGES = "is_add boolean, key string, last long"
# Slots per page of the state, and the first and last times of a slot without rows.
_PAGE, _NEVER, _NONE = 256, 1 << 62, -(1 << 62)
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def slots_of(timeout: int):
    """For ``mapInPandas`` over ``key, at`` (microseconds): first and last time per slot, and the clock."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = batch.assign(slot=batch["at"] // timeout).groupby(["key", "slot"], dropna=False)["at"].agg(first="min", last="max").reset_index()
                found["clock"] = pd.NaT
                clock = pd.DataFrame({"key": [batch["key"].iloc[0]], "slot": [None], "clock": [pd.Timestamp(batch["at"].max(), unit="us")]})
                yield pd.concat([found.astype({"slot": "Int64"}), clock.astype({"slot": "Int64"})])[["key", "slot", "first", "last", "clock"]]

    return run


class SilenceTimers(StatefulProcessor):
    """Emits ``is_add, key, last``: alerts for silence after ``last``, sent and withdrawn."""

    def __init__(self, timeout: int):
        self.timeout = timeout

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pages = handle.getMapState("pages", "page long", "slots binary")

    def _page(self, page: int) -> np.ndarray:
        """The first times, the last times and whether an alert was sent, for each slot of a page."""
        stored = self.pages.getValue((page,))
        if stored is None:
            return np.repeat(np.array([[_NEVER], [_NONE], [0]]), _PAGE, axis=1)
        return np.frombuffer(stored[0], np.int64).reshape(3, _PAGE).copy()

    def _store(self, page: int, slots: np.ndarray) -> None:
        self.pages.updateValue((page,), (slots.tobytes(),))

    def _timer(self, last):
        # Timers count milliseconds and fire once the clock is past them, so this one is a little early.
        return (last + self.timeout) // 1000 - 1

    def _changes(self, key: tuple, changes: list[tuple[bool, int]]) -> pd.DataFrame:
        keys = pd.Series([key[0]] * len(changes), dtype=object)
        return pd.DataFrame({"is_add": [c[0] for c in changes], "key": keys, "last": [c[1] for c in changes]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = pd.concat([batch.loc[batch["slot"].notna(), ["slot", "first", "last"]] for batch in rows]).astype("int64")
        slots = known.groupby("slot").agg({"first": "min", "last": "max"})
        changes: list[tuple[bool, int]] = []
        for page, part in slots.groupby(slots.index // _PAGE):
            changes += self._add(int(page), part.index.to_numpy() % _PAGE, part["first"].to_numpy(), part["last"].to_numpy())
        yield self._changes(key, changes)

    def _add(self, page: int, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[tuple[bool, int]]:
        slots = self._page(page)
        known, sent = slots[1].copy(), slots[2] > 0
        slots[0, at], slots[1, at] = np.minimum(slots[0, at], first), np.maximum(slots[1, at], last)
        after = np.append(slots[0, 1:], _NEVER)  # rows of the next page disprove alerts when they are added
        wrong = sent & ((slots[1] > known) | (after <= known + self.timeout))
        slots[2, wrong] = 0
        self._store(page, slots)
        changes = [(False, int(t)) for t in known[wrong]]
        if at[0] == 0:
            before = self._page(page - 1)
            if before[2, -1] and slots[0, 0] <= before[1, -1] + self.timeout:
                before[2, -1] = 0
                self._store(page - 1, before)
                changes.append((False, int(before[1, -1])))
        later = slots[1, slots[1] > known]
        if len(later):
            self.handle.registerTimer(int(self._timer(later.min())))
        return changes

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        clock, changes = timerValues.getCurrentWatermarkInMs(), []
        earliest = (expiredTimerInfo.getExpiryTimeInMs() + 1) * 1000 - self.timeout
        for page in {earliest // self.timeout // _PAGE, (earliest + 999) // self.timeout // _PAGE}:
            slots = self._page(page)
            after = np.append(slots[0, 1:], self._page(page + 1)[0, 0])
            silent = (slots[2] == 0) & (slots[1] > _NONE) & (after > slots[1] + self.timeout)
            due = silent & (self._timer(slots[1]) < clock)
            if due.any():
                slots[2, due] = 1
                self._store(page, slots)
                changes += [(True, int(t)) for t in slots[1, due]]
            waiting = slots[1, silent & ~due]
            if len(waiting):
                self.handle.registerTimer(int(self._timer(waiting.min())))
        yield self._changes(key, changes)


def alert_changes(rows: DataFrame, key: str, ts: str, timeout_minutes: int = 30) -> DataFrame:
    """The stream of alerts sent and withdrawn (``is_add, key, last`` in microseconds) for a stream of rows."""
    timeout = timeout_minutes * 60_000_000
    timed = rows.where(F.col(ts).isNotNull()).select(F.col(key).alias("key"), F.unix_micros(ts).alias("at"))
    slots = timed.mapInPandas(slots_of(timeout), _SLOTS).withWatermark("clock", "0 seconds")
    return slots.groupBy("key").transformWithStateInPandas(SilenceTimers(timeout), _CHANGES, "Append", "EventTime")


def source_silence_alerts(spark: SparkSession, tables_dir: str, replay_files: int | None = None,
                          timeout_minutes: int = 30) -> DataFrame:
    """``source, last_seen, alert_at``: the alerts that stand when the stream of lines has ended.

    The same alerts are computed in one batch over the table. Alerts found by only one of the two
    are stored next to the stream's output (``differences``), and their number is logged.
    """
    root = job_dir(spark, "silence-timers")
    lines = table_stream(spark, tables_dir, "text_lines", replay_files)
    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the store that keeps timers
    try:
        changes = alert_changes(lines, "source", "event_ts", timeout_minutes)
        writer = changes.writeStream.option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
        run_available(writer.foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/changes", batch_id)))
    finally:
        spark.conf.set(_PROVIDER, provider)
    table = read_table(spark, tables_dir, "text_lines")
    latest = table.agg(F.max("event_ts").alias("latest"))  # one row
    stored = spark.read.schema(_CHANGES).parquet(f"{root}/changes")
    standing = stored.groupBy("key", "last").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("net")).where("net > 0")
    last_seen = F.timestamp_micros("last")
    alerts = standing.select(F.col("key").alias("source"), last_seen.alias("last_seen"), (last_seen + et.interval(timeout_minutes)).alias("alert_at"))
    alerts = alerts.crossJoin(F.broadcast(latest)).where("alert_at <= latest").drop("latest")
    alerts.write.parquet(f"{root}/alerts")
    alerts = spark.read.schema("source string, last_seen timestamp, alert_at timestamp").parquet(f"{root}/alerts")

    batch = et.silence_alerts(table, "source", "event_ts", "line_id", timeout_minutes).distinct()
    only = lambda found, other, where: found.exceptAll(other).withColumn("only_in", F.lit(where))
    only(alerts, batch, "stream").union(only(batch, alerts, "batch")).write.parquet(f"{root}/differences")
    differences = spark.read.parquet(f"{root}/differences").count()
    LOG.log(logging.WARNING if differences else logging.INFO, "%d alerts differ between stream and batch: %s/differences", differences, root)
    return alerts
