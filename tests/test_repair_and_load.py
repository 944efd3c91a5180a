"""Lost changelog messages, keywords, typed records and the shared quarantine."""

import logging
import re

import pytest
from pyspark.sql import types as T

from riverbend.operators.changelog import fold_changelog, lost_messages
from riverbend.operators.tokens import keywords
from riverbend.plans import changelog_jobs as cj
from riverbend.plans import text_jobs as tj
from riverbend.sources.typed_records import bind_records
from tests.conftest import assert_same, bag, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(cj.repaired_changelog, cj.LOST_MESSAGES_SQL), (tj.source_keywords, tj.SOURCE_KEYWORDS_SQL)],
)
def test_jobs_equal_their_sql(spark, job, sql, folder):
    assert_same(job(spark, tables_dir(folder)), sql, tables_dir(folder))


def test_removed_messages_are_found_and_complete_the_table(spark):
    # A made-up changelog: every count of three words up to its last.
    messages = []
    for word, last, start in [("a", 6, 1), (None, 4, 20), ("", 1, 40)]:
        for k in range(last):
            if k:
                messages.append((start + k, False, word, k))
            messages.append((start + k, True, word, k + 1))
    lost = [(3, False, "a", 2), (5, True, "a", 5), (21, True, None, 2)]
    received = [m for m in messages if m not in lost]
    frame = spark.createDataFrame([*received, received[0], received[4]], "seq long, is_add boolean, word string, cnt long")
    found = lost_messages(frame)
    assert bag(found.collect()) == bag(lost)
    complete = spark.createDataFrame(received, frame.schema).unionByName(found)
    assert lost_messages(complete).count() == 0
    assert bag(fold_changelog(complete, ["word", "cnt"]).collect()) == bag([("a", 6), (None, 4), ("", 1)])


def test_completed_table_is_written(spark, small, tmp_path):
    cj.repaired_changelog(spark, small, f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").columns == ["word", "cnt"]


def test_keyword_ties_go_to_the_smaller_word(spark):
    # 2 * ln(4 / 1) equals 4 * ln(4 / 2): "b" and "a" tie in group x.
    rows = [("x", "b", 2), ("x", "a", 4), ("y", "a", 1), ("x", "all", 9), ("y", "all", 1), ("z", "all", 1), ("w", "all", 1)]
    found = keywords(spark.createDataFrame(rows, "g string, word string, cnt long"), "g", k=2).where("g = 'x'").collect()
    assert [(r["rank"], r.word) for r in sorted(found, key=lambda r: r["rank"])] == [(1, "a"), (2, "b")]


def test_records_are_bound_as_a_whole(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType())])
    texts = ["1|a\nb| 2.5\r", "2|a|b|3", "3|a|four", "x|a|1", "", None, "4||1e2"]
    rows = spark.createDataFrame([(t, "old") for t in texts], "record string, name string")
    got = {r.record: tuple(r)[1:] for r in bind_records(rows, schema, sep="|", key="id").collect()}
    assert got == {
        texts[0]: (3, None, 1, "a\nb", 2.5), texts[1]: (4, "fields", 2, None, None), texts[2]: (3, "number", 3, None, None),
        texts[3]: (3, "number", None, None, None), "": (1, "fields", None, None, None), None: (0, "fields", None, None, None), texts[6]: (3, None, 4, "", 100.0),
    }
