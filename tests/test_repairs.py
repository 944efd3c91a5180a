"""Cases that are easy to get wrong: odd line ends, checks under a row count, text files, zones."""

import numpy as np
import pytest
from riverbend.operators.vectors import dimension_check
from riverbend.plans import text_jobs as tj
from riverbend.plans import wordcount_jobs as wj
from riverbend.session import job_dir, read_table
from riverbend.sources.libsvm import classify_lines
from riverbend.sources.sinks import read_delimited, write_delimited
from riverbend.sources.word_files import KEPT, MALFORMED, TYPED_RECORD_FORMAT, WORD_FILE_FORMAT, classify_records
from tests.conftest import tables_dir

FIELDS = "rec_id long, age string, op_year string, nodes string, status string"


def test_libsvm_line_with_a_unicode_line_end_is_invalid(spark):
    rows = classify_lines(spark.createDataFrame([("1 1:2.5\u0085",), ("1 1:2.5",)], "line string")).collect()
    assert [r.status for r in rows] == ["invalid", "valid"]


def test_dimension_check_fails_even_when_only_counted(spark):
    with pytest.raises(Exception, match="differ in size"):
        dimension_check(spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "features array<double>")).count()


def test_text_files_keep_markers_and_quote_only_where_needed(spark):
    texts = ["\\N", "\\", "\\\\N", "", None, "a,b", 'say "x"', " pad ", "two\nlines", "cr\rhere", "plain"]
    rows = list(enumerate(texts))
    path = job_dir(spark, "text-files")
    write_delimited(spark.createDataFrame(rows, "i int, t string"), path)
    assert sorted(map(tuple, read_delimited(spark, path, "i int, t string").collect())) == rows
    assert "10,plain" in [r.value for r in spark.read.text(path).collect()]


@pytest.mark.parametrize("job,form", [
    (tj.delimited_records, WORD_FILE_FORMAT), (tj.typed_records, TYPED_RECORD_FORMAT),
    (wj.file_word_counts_csv, WORD_FILE_FORMAT), (wj.file_word_counts_via_changelog, WORD_FILE_FORMAT),
])
def test_malformed_file_records_are_stored(spark, tmp_path, job, form):
    d, rejected = tables_dir("sf0.001"), str(tmp_path / "rejected")
    result = job(spark, d, quarantine=rejected)
    kinds = dict(classify_records(read_table(spark, d, "word_files"), form).groupBy("kind").count().collect())
    stored = spark.read.parquet(rejected)
    assert stored.columns == ["file_id", "rec_no", "record"] and stored.count() == kinds[MALFORMED] > 0
    if "rec_no" in result.columns:
        assert result.count() == kinds[KEPT]
