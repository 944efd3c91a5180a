"""Patterns of consecutive rows against walking every key's rows one by one."""

import datetime as dt
import random

import pytest

from riverbend.operators.event_time import Step, match_steps
from riverbend.plans import event_jobs as ej
from tests.conftest import assert_same, bag, tables_dir

START = dt.datetime(2024, 3, 1)


def _matches(rows, steps, minutes):
    """Every match of ``(condition, repeat)`` steps, found backwards from its last row."""
    keys, found = {}, []
    for key, at, i, n in rows:
        if at is not None:
            keys.setdefault(key, []).append((at, i, n))
    for key, own in keys.items():
        own.sort()
        for end in range(len(own)):
            at, spans = end, []
            for holds, repeat in reversed(steps):
                if at < 0 or not holds(own[at][2]):
                    break
                first = at
                while repeat and first and holds(own[first - 1][2]):
                    first -= 1
                spans.insert(0, (own[first][1], own[at][1], at - first + 1))
                at = first - 1
            else:
                if own[end][0] - own[at + 1][0] <= dt.timedelta(minutes=minutes):
                    found.append((key, own[at + 1][0], own[end][0], *[x for s in spans for x in s]))
    return found


@pytest.mark.parametrize("pattern", [["n = 1", "n = 2"], ["n = 1", "n = 0+", "n > 1"], ["n > 0+", "n = 0", "n >= 0", "n = 1+", "n = 2"], ["n < 2+"]])
def test_matches_equal_walking_the_rows(spark, pattern):
    rng = random.Random(len(pattern))
    # Most rows belong to one key.
    rows = [(rng.choice("aaaaaab") if i % 9 else None, START + dt.timedelta(minutes=rng.randint(0, 900)) if i % 31 else None, i, rng.choice([0, 0, 0, 1, 2])) for i in range(500)]
    plain = {"n = 0": lambda n: n == 0, "n = 1": lambda n: n == 1, "n = 2": lambda n: n == 2, "n > 1": lambda n: n > 1, "n > 0": lambda n: n > 0, "n >= 0": lambda n: True, "n < 2": lambda n: n < 2}
    steps = [(p.removesuffix("+"), p.endswith("+")) for p in pattern]
    frame = spark.createDataFrame(rows, "k string, at timestamp, id long, n int").repartition(4)
    found = match_steps(frame, "k", "at", "id", [Step(*s) for s in steps], within_minutes=20)
    assert bag(found.collect()) == bag(_matches(rows, [(plain[c], r) for c, r in steps], 20))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_their_sql(spark, folder):
    assert_same(ej.purchase_paths(spark, tables_dir(folder)), ej.PURCHASE_PATHS_SQL, tables_dir(folder))
    assert_same(ej.long_empty_long(spark, tables_dir(folder)), ej.LONG_EMPTY_LONG_SQL, tables_dir(folder))
