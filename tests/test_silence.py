"""Silence alerts with timers, on made-up lines at the edges of the timeout."""

import datetime as dt
import os
import random

import pytest

from riverbend.plans.event_jobs import SILENCE_ALERTS_SQL
from riverbend.session import TABLE_SCHEMAS
from riverbend.streaming import jobs, silence
from tests.conftest import assert_same, bag, tables_dir

START = dt.datetime(2024, 3, 1, 10, 0, 0, 123_457)
MINUTE = dt.timedelta(minutes=1)
MICRO = dt.timedelta(microseconds=1)


def _store(spark, folder, rows):
    """A text_lines table of ``(source, event_ts)`` rows that arrive in the given order."""
    lines = [(i, source, at, START + i * MINUTE, "x") for i, (source, at) in enumerate(rows)]
    spark.createDataFrame(lines, TABLE_SCHEMAS["text_lines"]).coalesce(1).write.parquet(os.path.join(folder, "text_lines.parquet"))


def _standing(rows):
    times = {}
    for source, at in rows:
        if at is not None:
            times.setdefault(source, set()).add(at)
    latest = max(t for found in times.values() for t in found)
    return {
        (source, t, t + 30 * MINUTE) for source, found in times.items() for t in found
        if t + 30 * MINUTE <= latest and not any(t < other <= t + 30 * MINUTE for other in found)
    }


@pytest.mark.parametrize("files", [None, 4])
def test_timers_at_the_edge_and_late_lines(spark, tmp_path, files):
    rows = [("edge", START), ("one", START), ("two", START), ("gap", START), ("late", START), ("back", START + 200 * MINUTE)]
    rows += [("edge", START + 30 * MINUTE), ("one", START + 30 * MINUTE + MICRO), ("two", START + 30 * MINUTE + 2 * MICRO), ("none", None)]
    rows += [("clock", START + 300 * MINUTE), ("gap", START + 100 * MINUTE), ("gap", START + 100 * MINUTE)]
    rows += [("late", START + 7 * MINUTE), ("late", START + 60 * MINUTE), ("back", START + 10 * MINUTE), ("back", START + 190 * MINUTE)]
    rows += [("late", START + 35 * MINUTE), ("end", START + 270 * MINUTE), ("end2", START + 270 * MINUTE + MICRO), ("clock", START + 1 * MINUTE)]
    _store(spark, tmp_path, rows)
    want = bag(_standing(rows))
    assert bag(silence.source_silence_alerts(spark, str(tmp_path), files).collect()) == want
    assert bag(jobs.silence_alerts(spark, str(tmp_path), files).distinct().collect()) == want


def test_random_arrival_order(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.choice("abc"), START + rng.randint(0, 3000) * MINUTE / 2 + rng.choice([0, 0, 1]) * MICRO) for _ in range(250)]
    _store(spark, tmp_path, rows)
    assert bag(silence.source_silence_alerts(spark, str(tmp_path), 5).collect()) == bag(_standing(rows))


def test_stored_lines(spark, small):
    assert_same(silence.source_silence_alerts(spark, small), SILENCE_ALERTS_SQL, small)


def test_dropped_lines_are_named_so(spark, small):
    found = jobs.late_hourly_lines(spark, small)
    assert found.columns == ["source", "window_start", "dropped"]
    assert_same(found, jobs.LATE_HOURLY_LINES_SQL, tables_dir("sf0.001"))
