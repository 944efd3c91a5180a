"""Golden examples: the three-line word count, idempotent sinks and SVM corner cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from riverbend.ml.svm import LinearSvm
from riverbend.operators.tokens import count_words, explode_tokens
from riverbend.session import TABLE_SCHEMAS
from riverbend.sources.word_files import WORD_FILE_FORMAT, read_records, validate_files
from riverbend.streaming import jobs as sj

# A word file made up for these tests: header, then three records.
BODY = "words$Grey heron!$two herons; grey sky$Two, grey"
LINES = ["Grey heron!", "two herons; grey sky", "Two, grey"]


def test_word_file_gives_the_five_final_counts(spark):
    files = spark.createDataFrame([(1, "landing/dt=2024-03-01/a.csv", dt.datetime(2024, 3, 1), BODY)],
                                  TABLE_SCHEMAS["word_files"])
    records, quarantine = read_records(files, WORD_FILE_FORMAT)
    assert [r.words for r in records.orderBy("rec_no").collect()] == LINES
    assert quarantine.count() == 0
    counts = sorted(map(tuple, count_words(explode_tokens(records, "words", [])).collect()))
    assert counts == [("grey", 3), ("heron", 1), ("herons", 1), ("sky", 1), ("two", 2)]
    report = validate_files(files).first()
    assert (report.header, report.records, report.kept) == ("words", 3, 3)


def test_stream_gives_one_rolling_count_per_token(spark, tmp_path):
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "feed", base, base + dt.timedelta(seconds=i), text) for i, text in enumerate(LINES)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, TABLE_SCHEMAS["text_lines"]).coalesce(1).write.parquet(str(folder / "text_lines.parquet"))
    got = sj.rolling_word_counts(spark, str(folder), replay_files=3).orderBy("line_id", "pos").collect()
    assert [(r.word, r.cnt) for r in got] == [
        ("grey", 1), ("heron", 1), ("two", 1), ("herons", 1), ("grey", 2), ("sky", 1), ("two", 2), ("grey", 3)
    ]


def test_zero_vector_draw_sets_its_dual_to_one(spark):
    df = spark.createDataFrame([(1, 1.0, [0.0, 0.0])], "id long, y double, features array<double>")
    model = LinearSvm(blocks=1, iterations=1, local_iterations=1, regularization=0.5, seed=3).fit(df)
    assert model.weights == [0.0, 0.0]
    assert [r.alpha for r in model.duals.collect()] == [pytest.approx(1.0)]


def test_score_equal_to_threshold_is_negative(spark):
    from riverbend.ml.svm import LinearSvmModel

    df = spark.createDataFrame([(1, [1.0, -1.0]), (2, [2.0, 0.0])], "id long, features array<double>")
    got = {r.id: (r.score, r.prediction) for r in LinearSvmModel([1.0, 1.0], threshold=0.0).transform(df).collect()}
    assert got == {1: (0.0, -1.0), 2: (2.0, 1.0)}
    assert np.isclose(got[2][0], 2.0)
