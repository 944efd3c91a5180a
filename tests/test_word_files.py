"""Delimited text files on disk, read by several tasks. The files are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from riverbend.sources.word_files import numbered_records, read_delimited_files


@pytest.fixture
def files(tmp_path):
    rng = random.Random(1)
    record = lambda: rng.choice(["", "%note", "a#b", "é\n漢 x", "word " * rng.randint(1, 60)])
    bodies = {f"{i}.txt": "$".join(["words", *[record() for _ in range(n)]]) for i, n in enumerate([0, 3, 900, 40])}
    bodies["3.txt"] += "$"  # ends its last record
    bodies["4.txt"] = "words$" + "long " * 3000 + "$last"
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8", newline="")
    return tmp_path, bodies


def test_records_are_numbered_across_the_splits_of_a_file(spark, files, monkeypatch):
    path, bodies = files
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = numbered_records(spark, str(path)).withColumn("name", F.element_at(F.split("path", "/"), -1)).collect()
        scanned = spark.read.text(str(path), lineSep="$").withColumn("p", F.spark_partition_id()).where("_metadata.file_name = '2.txt'")
        assert scanned.select("p").distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i, r) for name, body in bodies.items() for i, r in enumerate(body.removesuffix("$").split("$"), 1)}
    assert {(r.name, r.rec_no, r.record) for r in rows} == want and len(rows) == len(want)


def test_batch_and_stream_give_the_same_records(spark, files):
    path, _ = files
    kept, malformed = read_delimited_files(spark, str(path))
    streamed, _ = read_delimited_files(spark, str(path), stream=True)
    query = streamed.writeStream.format("memory").queryName("streamed_word_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, spark.table("streamed_word_files").collect()))
    assert malformed.count() and all("#" in r.record for r in malformed.collect())
