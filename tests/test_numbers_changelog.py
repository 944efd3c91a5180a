"""Number-list jobs and changelog jobs against reference SQL, plus small built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riverbend.operators.changelog import emit_changelog, fold_changelog, resolve_upserts
from riverbend.operators.ordering import global_offsets, keyed_running_total, repeat_rows
from riverbend.plans import changelog_jobs as cj
from riverbend.plans import number_jobs as nj
from tests.conftest import assert_same, tables_dir

CASES = [
    (nj.even_numbers, nj.EVEN_NUMBERS_SQL),
    (nj.five_smallest, nj.FIVE_SMALLEST_SQL),
    (nj.sum_all, nj.SUM_ALL_SQL),
    (nj.sum_per_list, nj.SUM_PER_LIST_SQL),
    (nj.divisor_sums, nj.DIVISOR_SUMS_SQL),
    (nj.list_summaries, nj.LIST_SUMMARIES_SQL),
    (nj.running_sums, nj.RUNNING_SUMS_SQL),
    (cj.fold_received, cj.FOLD_RECEIVED_SQL),
    (cj.word_count_changelog, cj.WORD_COUNT_CHANGELOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), sql, d)


def test_integer_list_examples(spark):
    rows = [(i, 1, i, n) for i, n in enumerate([4, 5, 6, 1, 2, 3, 7, 8, 8, 9, 10])]
    df = spark.createDataFrame(rows, "num_id long, list_id long, pos int, n int")
    from riverbend.operators import numbers as ops

    assert [r.n for r in ops.keep_even(df).orderBy("pos").collect()] == [4, 6, 2, 8, 8, 10]
    assert [r.n for r in ops.smallest(df).orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    primes = spark.createDataFrame([(i, 1, i, n) for i, n in enumerate([2, 3, 5, 7, 11, 13])], df.schema)
    assert ops.total(primes).first().total == 41
    assert ops.divisor_total_per_list(primes).first().divisor_total == 47
    empty = spark.createDataFrame([], df.schema)
    assert ops.total(empty).first().total == 0


def test_changelog_of_a_word_that_comes_three_times(spark):
    toks = spark.createDataFrame(
        [(i + 1, w) for i, w in enumerate("rain wind rain rain sun".split())], "seq long, word string"
    )
    got = sorted(emit_changelog(toks).collect(), key=lambda r: (r.seq, r.is_add))
    assert [(r.is_add, r.word, r.cnt) for r in got] == [
        (True, "rain", 1), (True, "wind", 1), (False, "rain", 1), (True, "rain", 2),
        (False, "rain", 2), (True, "rain", 3), (True, "sun", 1),
    ]
    folded = fold_changelog(emit_changelog(toks), ["word", "cnt"])
    assert sorted(tuple(r) for r in folded.collect()) == [
        ("rain", 3), ("sun", 1), ("wind", 1)
    ]


@pytest.mark.parametrize(
    "msgs,expected",
    [
        ([(True, "r", 1), (True, "r", 1)], [("r", 1), ("r", 1)]),
        ([(False, "r", 1), (True, "r", 1)], []),
        ([(False, "r", 1)], []),
        ([(True, None, 3), (True, None, 3), (False, None, 3)], [(None, 3)]),
    ],
)
def test_fold_edge_cases(spark, msgs, expected):
    df = spark.createDataFrame(msgs, "is_add boolean, word string, cnt long")
    assert sorted(tuple(r) for r in fold_changelog(df, ["word", "cnt"]).collect()) == expected


def test_repeat_rows_large_counts_are_split(spark):
    df = spark.createDataFrame([("a", 10), ("b", 0), ("c", -2), ("d", 3)], "k string, n long")
    got = repeat_rows(df, "n", chunk_rows=4).groupBy("k").count().collect()
    assert sorted(tuple(r) for r in got) == [("a", 10), ("d", 3)]


def test_global_offsets_with_hot_copies(spark):
    # One row copied many times next to a few others: offsets are a permutation of prefix sums.
    rows = [(1, 5, 2)] * 50 + [(0, 1, 3), (2, 9, 1)]
    df = spark.createDataFrame(rows, "t int, id int, w int")
    got = global_offsets(df, ["t", "id"], "w", parts=4).collect()
    starts = sorted(r.offset for r in got)
    assert starts == [0] + [3 + 2 * i for i in range(50)] + [103]


def test_keyed_running_total_chunks_agree(spark):
    rows = [(k, i, (i * 7) % 5) for k in ("hot", "cold") for i in range(200 if k == "hot" else 7)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    small = keyed_running_total(df, ["k"], ["i"], "v", F.floor(F.col("i") / 8)).collect()
    big = keyed_running_total(df, ["k"], ["i"], "v", F.lit(0)).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, big))


def test_resolve_upserts_order_and_replays(spark):
    msgs = [
        (1, 1, True, "a", 1), (2, 2, False, "a", 1), (3, 2, True, "a", 2), (4, 3, True, "b", 1),
        (5, 4, False, "b", 1), (6, 5, True, None, 7), (3, 2, True, "a", 2),
    ]
    df = spark.createDataFrame(msgs, "msg_id long, seq long, is_add boolean, word string, cnt long")
    assert sorted(map(tuple, resolve_upserts(df).collect()), key=str) == sorted([("a", 2), (None, 7)], key=str)
