"""What streams keep between micro-batches."""

import datetime as dt
import os
import random

import pytest

from riverbend.plans.changelog_jobs import ROLLING_WORD_COUNTS_SQL, WORD_COUNT_CHANGELOG_SQL
from riverbend.plans.number_jobs import RUNNING_SUMS_SQL
from riverbend.session import TABLE_SCHEMAS
from riverbend.streaming import jobs
from tests.conftest import assert_same

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("every", [1, 2, 10])
def test_batches_store_only_changed_words(spark, tmp_path, monkeypatch, every):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", every)
    # Made-up lines; each batch of two has a word of its own and one that all share.
    lines = [(i, "s", START, START + dt.timedelta(minutes=i), f"all own{i // 2} all") for i in range(10)]
    spark.createDataFrame(lines, TABLE_SCHEMAS["text_lines"]).coalesce(1).write.parquet(f"{tmp_path}/text_lines.parquet")
    root = jobs._run_word_count_stream(spark, str(tmp_path), 5, "state-test", with_changes=True)
    state = {(r.batch_id, r.word): r.cnt for r in spark.read.parquet(f"{root}/state").collect()}
    assert state == {(b, w): n for b in range(5) for w, n in (("all", 4 * (b + 1)), (f"own{b}", 2))}
    rolling = sorted((r.seq, r.cnt) for r in spark.read.parquet(f"{root}/rolling").where("word = 'all'").collect())
    assert [cnt for _, cnt in rolling] == list(range(1, 21))


def test_word_count_streams_equal_their_batch_form(spark, small, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    assert_same(jobs.rolling_word_counts(spark, small, 5), ROLLING_WORD_COUNTS_SQL, small)
    assert_same(jobs.changelog_stream(spark, small, 3), WORD_COUNT_CHANGELOG_SQL, small)


def test_pairs_of_disordered_events_are_all_found(spark, tmp_path):
    # Made-up events whose ids do not follow their times.
    rng = random.Random(3)
    events = [(i, START + dt.timedelta(minutes=rng.randint(0, 3000)), rng.randint(0, 5), rng.choice(["click", "purchase"]), 1.0, None) for i in range(400)]
    spark.createDataFrame(events, TABLE_SCHEMAS["events"]).coalesce(1).write.parquet(os.path.join(tmp_path, "events.parquet"))
    want = {(a[0], b[0]) for a in events for b in events if a[3] == "click" and b[3] == "purchase" and a[2] == b[2] and dt.timedelta(0) <= b[1] - a[1] <= dt.timedelta(hours=1)}
    for files in (None, 6):
        assert {(r.click_id, r.purchase_id) for r in jobs.click_purchase_pairs(spark, str(tmp_path), files).collect()} == want


def test_list_sums_go_on_across_batches_and_chunks(spark, small, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    monkeypatch.setattr(jobs, "DEFAULT_CHUNK_ROWS", 7)
    assert_same(jobs.rolling_list_sums(spark, small, 5), RUNNING_SUMS_SQL, small)


def test_streams_read_a_single_file_by_its_store_address(spark, small):
    assert jobs.lines_per_source(spark, f"file://{small}").count() == jobs.lines_per_source(spark, small).count() > 0
