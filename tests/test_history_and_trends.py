"""Versioned counts, rising words, watermark delays, revised hourly counts, word ranks and recommendations."""

import datetime as dt
import logging
import re
from collections import Counter

import numpy as np
import pytest
from riverbend.operators import event_time as et
from riverbend.operators.changelog import fold_changelog, value_history, values_as_of
from riverbend.operators.graph import page_rank
from riverbend.operators.tokens import rising_words, word_successors
from riverbend.plans import changelog_jobs as cj
from riverbend.plans import event_jobs as ej
from riverbend.plans import text_jobs as tj
from riverbend.session import TABLE_SCHEMAS, read_table
from riverbend.streaming.revisions import HOURLY_COUNT_REVISIONS_SQL, RevisedHours, hourly_count_revisions
from tests.conftest import assert_same, bag, tables_dir

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (cj.word_count_history, cj.WORD_COUNT_HISTORY_SQL),
        (ej.trending_words, ej.TRENDING_WORDS_SQL),
        (ej.watermark_delays, ej.WATERMARK_DELAYS_SQL),
        (hourly_count_revisions, HOURLY_COUNT_REVISIONS_SQL),
    ],
)
def test_jobs_equal_their_sql(spark, job, sql, folder):
    assert_same(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def test_history_gives_the_counts_of_any_position(spark):
    # A made-up changelog as (msg_id, seq, is_add, word, cnt).
    rows = [
        (1, 1, True, "a", 1), (3, 4, True, "a", 2), (2, 4, False, "a", 1), (2, 4, False, "a", 1), (4, 6, False, "a", 2),
        (5, 9, True, "a", 7), (6, 2, True, None, 1), (7, 3, True, "", 5), (8, 8, True, "", 5),
    ]
    history = value_history(spark.createDataFrame(rows, "msg_id long, seq long, is_add boolean, word string, cnt long"))
    assert bag(history.collect()) == bag(
        [("a", 1, 1, 4), ("a", 2, 4, 6), ("a", 7, 9, None), (None, 1, 2, None), ("", 5, 3, 8), ("", 5, 8, None)]
    )
    for seq, want in {0: {}, 3: {"a": 1, None: 1, "": 5}, 4: {"a": 2, None: 1, "": 5}, 7: {None: 1, "": 5}, 9: {"a": 7, None: 1, "": 5}}.items():
        assert dict(map(tuple, values_as_of(history, seq).collect())) == want


def test_rising_words_need_the_day_before(spark):
    day = dt.date(2024, 3, 1)
    after = lambda n: day + dt.timedelta(days=n)
    counts = [(after(0), "a", 5), (after(0), "b", 5), (after(1), "a", 6), (after(1), "d", 2), (after(1), "c", 2), (after(3), "a", 1)]
    totals = [(after(0), 10), (after(1), 10), (after(3), 1)]
    found = rising_words(spark.createDataFrame(counts, "day date, word string, cnt long"), spark.createDataFrame(totals, "day date, tokens long"), k=2)
    # "c" and "d" tie; "b" fell; the fourth day follows one without words.
    assert sorted((r.day, r["rank"], r.word, r.cnt, round(r.rise, 9)) for r in found.collect()) == [(after(1), 1, "c", 2, 0.2), (after(1), 2, "d", 2, 0.2)]


def _lines(spark, rows):
    # Made-up feed lines in order of arrival: (source, minutes after BASE).
    data = [(i, s, BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=i), "x") for i, (s, m) in enumerate(rows)]
    return spark.createDataFrame(data, TABLE_SCHEMAS["text_lines"])


def test_smallest_delay_at_its_edges(spark):
    # The second row of "a" comes exactly 5 minutes after its window closed, that of "b" just before the sixth.
    lines = _lines(spark, [("a", 0), ("z", 65), ("a", 1), ("z", 65.99), ("b", 59)])
    found = {r.source: tuple(r)[1:] for r in et.smallest_delay(lines, "source", ["ingest_ts", "line_id"], "event_ts").collect()}
    assert found == {"a": (2, 6, 0), "b": (1, 6, 0), "z": (2, 0, 0)}
    half = et.smallest_delay(lines, "source", ["ingest_ts", "line_id"], "event_ts", lost_percent=50)
    assert {r.source: tuple(r)[1:] for r in half.collect()} == {"a": (2, 0, 1), "b": (1, 6, 0), "z": (2, 0, 0)}


def test_revisions_go_on_after_a_restart(spark, tmp_path, caplog):
    """The changelog folds to the latest counts, whatever the micro-batches and stops between them."""
    lines = _lines(spark, [("a", 0), ("a", 5), ("b", 200), ("a", 7), ("c", 8), ("a", 9), ("b", 70 + 24 * 60), ("a", 10), ("b", 71 + 24 * 60), ("a", 11)])
    rows = lines.collect()
    hours = RevisedHours(f"{tmp_path}/hours")
    for first, last in [(0, 4), (4, 7), (7, 10)]:
        spark.createDataFrame(rows[first:last], lines.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        hours.run(spark.readStream.schema(lines.schema).parquet(f"{tmp_path}/in"))
    found = [(r.source, r.window_start.astimezone(dt.timezone.utc).hour, r.revision, r.lines, r.line_id) for r in hours.revisions(spark).collect()]
    # Row 7 comes exactly a day after its window closed, row 9 a minute later.
    assert sorted(found, key=str) == sorted(
        [("a", 0, 0, 2, None), ("a", 0, 1, 3, 3), ("a", 0, 2, 4, 5), ("a", 0, 3, 5, 7), ("b", 3, 0, 1, None), ("b", 1, 0, 2, None), ("c", 0, 1, 1, 4)], key=str
    )
    assert hours.dropped(spark) == 1
    current = fold_changelog(hours.changes(spark), ["source", "window_start", "lines"])
    assert sorted((r.source, r.lines) for r in current.collect()) == [("a", 5), ("b", 1), ("b", 2), ("c", 1)]


def test_revisions_do_not_depend_on_micro_batches(spark, small, caplog):
    with caplog.at_level(logging.INFO):
        assert_same(hourly_count_revisions(spark, small, replay_files=4), HOURLY_COUNT_REVISIONS_SQL, small)
    assert re.search(r"dropped: \d+", caplog.text)


def _exact_ranks(ways: Counter, nodes: list) -> dict:
    """Solve the equations of the ranks directly."""
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    moves = np.zeros((n, n))
    for (u, v), weight in ways.items():
        moves[at[v], at[u]] += weight
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {v: (out[i], scores[i]) for v, i in at.items()}


def test_page_rank_of_a_slowly_mixing_graph(spark, tmp_path):
    # Two rings joined by one weak way, a node without a way out, one without any way, and a loop.
    ways = Counter({(f"a{i}", f"a{(i + 1) % 7}"): 3.0 for i in range(7)} | {(f"b{i}", f"b{(i + 1) % 5}"): 1.0 for i in range(5)})
    ways |= {("a0", "b0"): 0.01, ("b3", "end"): 2.0, ("a2", "a2"): 5.0}
    rows = [(u, v, w) for (u, v), w in ways.items()] + [("alone", None, 1.0), ("a1", None, 1.0)]
    exact = _exact_ranks(ways, sorted({v for pair in ways for v in pair} | {"alone"}))
    found = page_rank(spark.createDataFrame(rows, "node string, next string, weight double"), f"{tmp_path}/ranks").collect()
    assert len(found) == len(exact) and sum(r.score for r in found) == pytest.approx(1)
    for r in found:
        assert (r.out_weight, r.score) == (pytest.approx(exact[r.node][0]), pytest.approx(exact[r.node][1], rel=1e-3))


def test_page_rank_of_parts_that_hardly_mix_takes_few_rounds(spark, tmp_path):
    # Two groups of nodes with many ways inside each and a single one between them.
    rng, ways = np.random.default_rng(3), Counter({("a0", "b0"): 1.0})
    for group, size in (("a", 60), ("b", 25)):
        ways.update((f"{group}{u}", f"{group}{v}") for u, v in zip(rng.integers(0, size, 900), (size * rng.random(900) ** 2).astype(int)))
    rows = [(u, v, float(w)) for (u, v), w in ways.items()]
    exact = _exact_ranks(ways, sorted({v for pair in ways for v in pair}))
    found = page_rank(spark.createDataFrame(rows, "node string, next string, weight double"), f"{tmp_path}/ranks").collect()
    assert {r.node: r.score for r in found} == pytest.approx({v: score for v, (_, score) in exact.items()}, rel=1e-3)
    assert len(list(tmp_path.glob("ranks/round=*"))) <= 15


def test_page_rank_without_nodes(spark, tmp_path):
    assert page_rank(spark.createDataFrame([], "node string, next string, weight double"), f"{tmp_path}/none").count() == 0


def test_successors_stay_within_their_line(spark):
    lines = spark.createDataFrame([("A b a",), ("a.\n",), (None,), ("",), (" , ",)], "words string")
    assert bag(word_successors(lines).collect()) == bag([("a", "b"), ("b", "a"), ("a", None), ("a", ""), ("", None)])


def test_word_ranks_solve_their_equations(spark, small):
    ways, nodes = Counter(), set()
    for r in word_successors(read_table(spark, small, "text_lines")).collect():
        nodes.add(r.word)
        if r.next is not None:
            ways[r.word, r.next] += 1
    exact = _exact_ranks(ways, sorted(nodes))
    found = tj.word_ranks(spark, small).collect()
    assert len(found) == len(exact)
    for r in found:
        assert r.followers == exact[r.word][0] and r.score == pytest.approx(exact[r.word][1], rel=1e-3)
