"""Boundary cases of the event-time rules on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverbend.operators import event_time as et
from riverbend.session import TABLE_SCHEMAS

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _lines(spark, rows):
    # Made-up feed lines for the test: (line_id, source, minutes after BASE, arrival minutes, words).
    data = [
        (i, src, None if m is None else BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=a), w)
        for i, src, m, a, w in rows
    ]
    return spark.createDataFrame(data, TABLE_SCHEMAS["text_lines"])


def test_session_gap_of_exactly_ten_minutes_starts_a_new_session(spark):
    df = _lines(spark, [(1, "s", 0, 0, "a"), (2, "s", 9.99, 10, "a"), (3, "s", 19.99, 20, "a"), (4, "s", 40, 40, "a"),
                        (5, "s", None, 41, "a")])
    got = sorted((r.session_start, r.lines) for r in et.sessions(df, "source", "event_ts", "line_id", 10).collect())
    assert [n for _, n in got] == [2, 1, 1]


def test_silence_timer_at_the_last_event_time_fires(spark):
    df = _lines(spark, [(1, "a", 0, 0, "x"), (2, "a", 30, 30, "x"), (3, "b", 60, 60, "x"), (4, "b", 60, 61, "x")])
    got = sorted((r.source, r.last_seen.replace(tzinfo=dt.timezone.utc))
                 for r in et.silence_alerts(df, "source", "event_ts", "line_id", 30).collect())
    # a@0 -> next a@30 is not later than the timer; a@30 has no next and its timer (60) equals
    # the largest time, so it fires; b's timers (90) lie after the largest time.
    assert got == [("a", BASE + dt.timedelta(minutes=30))]


def test_window_ending_at_the_watermark_is_late(spark):
    # Rows arrive in this order; the third arrives after a row 70 minutes later in event time.
    df = _lines(spark, [(1, "s", 5, 0, "x"), (2, "s", 70, 1, "x"), (3, "s", 59, 2, "x"), (4, "s", 55, 3, "x")])
    marked = et.accepted_on_time(df, ["ingest_ts", "line_id"], "event_ts", 10)
    late = {r.line_id: r.late for r in marked.collect()}
    # The watermark is 70 - 10 = 60 minutes; the window [0, 60) ends at 60, so rows 3 and 4 are late.
    assert late == {1: False, 2: False, 3: True, 4: True}


def test_patterns_may_overlap(spark):
    long = " ".join(["w"] * 10)
    df = _lines(spark, [(1, "s", 0, 0, long), (2, "s", 1, 1, ""), (3, "s", 2, 2, long), (4, "s", 3, 3, ""),
                        (5, "s", 4, 4, long), (6, "s", 500, 500, ""), (7, "s", 501, 501, long)])
    lines = df.withColumn("n_tokens", F.coalesce(F.size(F.split("words", " ")), F.lit(0)))
    lines = lines.withColumn("n_tokens", F.when(F.col("words") == "", 0).otherwise(F.col("n_tokens")))
    steps = [et.Step("n_tokens >= 10"), et.Step("n_tokens = 0"), et.Step("n_tokens >= 10")]
    got = et.match_steps(lines, "source", "event_ts", "line_id", steps, within_minutes=360)
    # (1, 2, 3) and (3, 4, 5) overlap; (5, 6, 7) spans more than six hours.
    assert sorted((r.last_0, r.last_1, r.last_2) for r in got.collect()) == [(1, 2, 3), (3, 4, 5)]
