"""Streaming jobs: their final content equals the batch result, over several micro-batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverbend.plans import changelog_jobs as cj
from riverbend.plans import event_jobs as ej
from riverbend.plans import number_jobs as nj
from riverbend.plans import text_jobs as tj
from riverbend.session import TABLE_SCHEMAS, job_dir, read_table
from riverbend.streaming import jobs as sj
from riverbend.streaming.runner import run_available
from riverbend.streaming.source import custom_source_lines, read_text_lines_stream
from tests.conftest import assert_same, bag, duck, tables_dir

SMALL = "sf0.001"

CASES = [
    (sj.lines_per_source, "SELECT source, count(*) AS cnt FROM text_lines GROUP BY source"),
    (sj.word_count_table, tj.WORD_COUNTS_SQL),
    (sj.token_rows, tj.LINE_TOKENS_SQL),
    (sj.rolling_list_sums, nj.RUNNING_SUMS_SQL),
    (sj.retracted_word_counts,
     cj.FOLD_RECEIVED_SQL.replace("FROM retract_messages", "FROM (SELECT DISTINCT * FROM retract_messages)")),
]


@pytest.mark.parametrize("replay", [None, 3])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, job, sql, replay):
    d = tables_dir(SMALL)
    assert_same(job(spark, d, replay_files=replay), sql, d)


def test_distinct_lines(spark):
    d = tables_dir(SMALL)
    assert_same(sj.distinct_lines(spark, d, replay_files=3), "SELECT DISTINCT * FROM text_lines", d)


@pytest.mark.parametrize("replay", [None, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rolling_word_counts(spark, folder, replay):
    d = tables_dir(folder)
    assert_same(sj.rolling_word_counts(spark, d, replay_files=replay), cj.ROLLING_WORD_COUNTS_SQL, d)


def test_changelog_stream_equals_batch_changelog(spark):
    d = tables_dir(SMALL)
    got = sj.changelog_stream(spark, d, replay_files=3)
    assert bag(got.select("is_add", "seq", "word", "cnt").collect()) == bag(cj.word_count_changelog(spark, d).collect())


def test_upsert_sink_keeps_latest_per_word(spark):
    d = tables_dir(SMALL)
    from riverbend.operators.changelog import resolve_upserts
    from riverbend.session import read_table

    want = resolve_upserts(read_table(spark, d, "retract_messages").dropDuplicates(["msg_id"]))
    got = sj.upserted_word_counts(spark, d, replay_files=3)
    assert bag(got.collect()) == bag(want.collect())


def test_resume_after_stop(spark, monkeypatch, tmp_path):
    d, committed = tables_dir(SMALL), []
    batches = lambda: len(list(tmp_path.glob("resumed-word-counts/checkpoint/commits/[0-9]*")))
    monkeypatch.setattr(sj, "job_dir", lambda _, job: f"{tmp_path}/{job}")
    monkeypatch.setattr(sj, "run_available", lambda writer: (committed.append(batches()), run_available(writer)))
    want = tj.WORD_COUNTS_SQL.replace("FROM text_lines", "FROM (SELECT DISTINCT * FROM text_lines)")
    assert_same(sj.resumed_word_counts(spark, d, replay_files=4), want, d)
    assert 0 < committed[0] < batches()  # stopped midway


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_click_purchase_pairs(spark, folder):
    d = tables_dir(folder)
    sql = """
    SELECT c.event_id, p.event_id, c.user_id, timezone('UTC', c.ts), timezone('UTC', p.ts)
    FROM events c JOIN events p ON c.user_id = p.user_id
    WHERE c.event_type = 'click' AND p.event_type = 'purchase'
      AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR
    """
    got = bag((r.click_id, r.purchase_id, r.user_id, r.click_ts.replace(tzinfo=None), r.purchase_ts.replace(tzinfo=None))
              for r in sj.click_purchase_pairs(spark, d).collect())
    want = bag(tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") else x for x in r) for r in duck(sql, d))
    assert got == want


def test_custom_source_emits_every_row_once(spark):
    d = tables_dir(SMALL)
    assert_same(custom_source_lines(spark, d), "SELECT * FROM text_lines", d)


def test_named_stream_scan(spark):
    d = tables_dir(SMALL)
    assert_same(sj.named_stream_scan(spark, d), "SELECT * FROM text_lines", d)


@pytest.mark.parametrize("replay", [None, 4])
@pytest.mark.parametrize("folder", [SMALL, "odd"])
@pytest.mark.parametrize("job,sql", [
    (sj.silence_alerts, ej.SILENCE_ALERTS_SQL),
    (sj.on_time_hourly_lines, ej.ON_TIME_HOURLY_LINES_SQL),
    (sj.late_hourly_lines, sj.LATE_HOURLY_LINES_SQL),
], ids=["silence", "on_time", "late"])
def test_event_time_streams_match_batch(spark, job, sql, folder, replay):
    d = tables_dir(folder)
    assert_same(job(spark, d, replay_files=replay), sql, d)


def test_late_line_withdraws_an_alert(spark, tmp_path):
    # Made-up feed, (arrival, event time) in minutes: the line at 25 arrives after the one at 50
    # and closes the silence between 0 and 50.
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda m: base + dt.timedelta(minutes=m)
    rows = [(i, "a", at(event), at(arrival), "x") for i, (arrival, event) in enumerate([(0, 0), (50, 50), (51, 25), (200, 200)])]
    spark.createDataFrame(rows, TABLE_SCHEMAS["text_lines"]).write.parquet(f"{tmp_path}/text_lines.parquet")
    got = sj.silence_alerts(spark, str(tmp_path), replay_files=4)
    assert bag(got.collect()) == bag([("a", at(50), at(80))])


def test_watermark_drops_are_counted(spark):
    d = tables_dir(SMALL)
    accepted, dropped = sj.watermarked_hourly_lines(spark, d, replay_files=4)
    total = duck("SELECT count(*) FROM text_lines WHERE event_ts IS NOT NULL", d)[0][0]
    kept = sum(r.lines for r in accepted.collect())
    assert kept + dropped == total
    assert dropped >= 0


def test_watermark_moves_between_micro_batches_by_default(spark):
    d = tables_dir("sf0.01")
    total = duck("SELECT count(*) FROM text_lines WHERE event_ts IS NOT NULL", d)[0][0]
    assert 0 < sum(r.lines for r in sj.watermarked_hourly_line_counts(spark, d).collect()) < total


def test_custom_source_resumes_after_the_table_has_grown(spark, tmp_path):
    lines = read_table(spark, tables_dir(SMALL), "text_lines")
    middle = lines.agg(F.percentile_approx("ingest_ts", 0.5)).first()[0]
    root, table = job_dir(spark, "custom-resume"), str(tmp_path / "text_lines")

    def run():
        stream = read_text_lines_stream(spark, table)
        run_available(stream.writeStream.option("checkpointLocation", f"{root}/ck").format("parquet").option("path", f"{root}/out"))
        return spark.read.parquet(f"{root}/out")

    early = lines.where(F.col("ingest_ts") <= middle)
    early.repartition(3).write.parquet(table)
    assert bag(run().collect()) == bag(early.collect())
    lines.where(F.col("ingest_ts") > middle).repartition(2).write.mode("append").parquet(table)
    assert bag(run().collect()) == bag(lines.collect())
