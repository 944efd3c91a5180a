"""Property checks over generated inputs: changelog, running totals and partitioning laws."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverbend.operators.changelog import emit_changelog, fold_changelog
from riverbend.operators.numbers import running_total
from riverbend.operators.ordering import global_offsets

WORDS = st.lists(st.sampled_from(["a", "b", "c", "", "dé", "Σ"]), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(words=WORDS)
def test_folding_the_emitted_changelog_gives_the_counts(spark, words):
    toks = spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "seq long, word string")
    changes = emit_changelog(toks, chunk_rows=4)
    assert changes.count() == 2 * len(words) - len(set(words))
    folded = Counter(tuple(r) for r in fold_changelog(changes, ["word", "cnt"]).collect())
    assert folded == Counter((w, c) for w, c in Counter(words).items())


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40),
       lists=st.integers(1, 3))
def test_last_running_value_is_the_list_sum(spark, values, lists):
    rows = [(i, i % lists, i // lists, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "num_id long, list_id long, pos int, n int")
    out = running_total(df, chunk_rows=2).collect()
    last = {}
    for r in sorted(out, key=lambda r: (r.list_id, r.pos, r.num_id)):
        last[r.list_id] = r.running
    want = {}
    for _, lst, _, v in rows:
        want[lst] = want.get(lst, 0) + (v or 0)
    assert last == want


@SETTINGS
@given(values=st.lists(st.integers(0, 5), min_size=1, max_size=30), parts=st.integers(1, 5))
def test_repartitioning_changes_no_offsets(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, w long")
    a = {r.id: r.offset for r in global_offsets(df, ["id"], "w", parts=2).collect()}
    b = {r.id: r.offset for r in global_offsets(df.repartition(parts), ["id"], "w", parts=parts).collect()}
    assert a == b
    acc, want = 0, {}
    for i, v in enumerate(values):
        want[i] = acc
        acc += v
    assert a == want


def test_word_counts_ignore_partitioning(spark):
    from riverbend.operators.tokens import count_words, explode_tokens

    # Made-up lines for the test.
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(["It's A;;b!", "a.\n", None, "", "A b c"] * 5)],
                                  "id long, t string")
    one = sorted(map(tuple, count_words(explode_tokens(lines.coalesce(1), "t", [])).collect()))
    many = sorted(map(tuple, count_words(explode_tokens(lines.repartition(7), "t", [])).collect()))
    assert one == many
    assert dict(one)["a"] == 15 and dict(one)[""] == 5
