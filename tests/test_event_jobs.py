"""Event-time jobs against reference SQL."""

from __future__ import annotations

import pytest

from riverbend.plans import event_jobs as ej
from tests.conftest import assert_same, tables_dir

CASES = [
    (ej.hourly_lines_tokens, ej.HOURLY_LINES_TOKENS_SQL),
    (ej.sliding_hour_lines, ej.SLIDING_HOUR_LINES_SQL),
    (ej.activity_sessions, ej.ACTIVITY_SESSIONS_SQL),
    (ej.silence_alerts, ej.SILENCE_ALERTS_SQL),
    (ej.long_empty_long, ej.LONG_EMPTY_LONG_SQL),
    (ej.on_time_hourly_lines, ej.ON_TIME_HOURLY_LINES_SQL),
    (ej.hourly_word_counts, ej.HOURLY_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), sql, d)
