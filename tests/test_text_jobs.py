"""Text jobs against their DuckDB reference SQL, plus tokenizer edge cases."""

from __future__ import annotations

import pytest

from riverbend.functions.text import raw_pieces, tokens
from riverbend.plans import text_jobs as tj
from riverbend.sources.table_functions import register_tokenizer, tokenize_lateral
from tests.conftest import assert_same, tables_dir

CASES = [
    (tj.tokenize_lines, tj.RAW_PIECES_SQL),
    (tj.normalize_pieces, tj.PIECE_WORDS_SQL),
    (tj.line_tokens, tj.LINE_TOKENS_SQL),
    (tj.lateral_tokens, tj.LATERAL_TOKENS_SQL),
    (tj.word_pairs, tj.WORD_PAIRS_SQL),
    (tj.project_lines, tj.PROJECT_LINES_SQL),
    (tj.register_and_scan, tj.ALL_LINES_SQL),
    (tj.union_texts, tj.UNION_TEXTS_SQL),
    (tj.lines_per_source, tj.LINES_PER_SOURCE_SQL),
    (tj.count_lines, tj.COUNT_LINES_SQL),
    (tj.line_word_counts, tj.WORD_COUNTS_SQL),
    (tj.most_frequent_words, tj.TOP_WORDS_SQL),
    (tj.source_word_counts, tj.SOURCE_WORD_COUNTS_SQL),
    (tj.formatted_word_counts, tj.FORMATTED_WORD_COUNTS_SQL),
    (tj.insert_word_counts, tj.INSERTED_WORD_COUNTS_SQL),
    (tj.delimited_records, tj.DELIMITED_RECORDS_SQL),
    (tj.typed_records, tj.TYPED_RECORDS_SQL),
    (tj.word_file_report, tj.WORD_FILE_REPORT_SQL),
    (tj.file_record_tokens_sql, tj.FILE_RECORD_TOKENS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("It's A;;b!", ["it", "s", "a", "b"]),
        ("a.\n", ["a", ""]),
        ("a\nb c?", ["a\nb", "c?"]),
        ("\tX\t y", ["x", "y"]),
        ("", []),
        (None, None),
        ("İ ΟΔΟΣ", ["i̇", "οδος"]),
    ],
)
def test_tokenizer_edge_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokens("t")).first()[0] == expected


def test_pieces_keep_case_and_inner_whitespace(spark):
    df = spark.createDataFrame([("A\tb-c:d e,,F",)], "t string")
    assert df.select(raw_pieces("t")).first()[0] == ["A\tb-c:d e", "F"]


def test_sql_function_and_dataframe_form_agree(spark):
    df = spark.createDataFrame([(1, "Low tide"), (2, "tide, turning Tide"), (3, None), (4, "..")], "id long, t string")
    df.createOrReplaceTempView("tf_input")
    name = register_tokenizer(spark)
    via_sql = spark.sql(f"SELECT i.id, x.pos, x.word FROM tf_input AS i, LATERAL {name}(i.t) AS x")
    via_api = tokenize_lateral(df, "t", ["id"])
    rows = sorted(via_sql.collect())
    assert rows == sorted(via_api.collect())
    assert [r.word for r in rows] == ["low", "tide", "tide", "turning", "tide"]


def test_landed_files_read_as_a_stream(spark, tmp_path):
    from riverbend.session import job_dir, read_table
    from riverbend.sources.word_files import WORD_FILE_FORMAT, read_delimited_files, read_records
    from riverbend.streaming.runner import run_available

    d = tables_dir("sf0.001")
    files = read_table(spark, d, "word_files").select("file_id", "body").collect()
    landing = tmp_path / "landing"
    landing.mkdir()
    for r in files:
        (landing / f"{r.file_id}.txt").write_bytes(r.body.encode("utf-8"))
    records, quarantine = read_delimited_files(spark, str(landing), WORD_FILE_FORMAT, stream=True)
    out = job_dir(spark, "landed-stream")
    run_available(records.writeStream.option("checkpointLocation", f"{out}/ck").format("parquet")
                  .option("path", f"{out}/data"))
    got = sorted((int(r.path.rsplit("/", 1)[1].split(".")[0]), r.rec_no, r.words)
                 for r in spark.read.parquet(f"{out}/data").collect())
    want_df, _ = read_records(read_table(spark, d, "word_files"), WORD_FILE_FORMAT)
    want = sorted((r.file_id, r.rec_no, r.words) for r in want_df.collect())
    assert got == want
