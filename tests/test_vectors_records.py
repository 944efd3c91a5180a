"""Vector, survival-record and LibSVM jobs against reference SQL, plus edge cases."""

from __future__ import annotations

import pytest
from riverbend.plans import vector_jobs as vj
from riverbend.sources import libsvm
from tests.conftest import tables_dir


def test_blocks_are_balanced(spark):
    d = tables_dir("sf0.001")
    blocks = vj.training_blocks(spark, d, k=8).collect()
    sizes = {}
    for r in blocks:
        sizes.setdefault(r.block_id, []).append((r.vec_id, r.idx))
    counts = [len(v) for v in sizes.values()]
    assert max(counts) - min(counts) <= 1
    for rows in sizes.values():
        rows.sort()
        assert [i for _, i in rows] == list(range(len(rows)))
    assert len({r.vec_id for r in blocks}) == len(blocks)


def test_libsvm_line_rules(spark):
    lines = [
        (1, "1 1:0.5 3:2"), (2, "-1\t2:1e3 "), (3, "# comment"), (4, "   "), (5, None), (6, "1 2:1 1:3"),
        (7, "1 0:1"), (8, "1 1:abc"), (9, "1:3 2:4"), (10, "+1"), (11, "1 1:1 1:2"),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    status = {r.line_id: r.status for r in libsvm.classify_lines(df).collect()}
    assert status == {1: "valid", 2: "valid", 3: "skipped", 4: "skipped", 5: "skipped", 6: "invalid",
                      7: "invalid", 8: "invalid", 9: "invalid", 10: "valid", 11: "invalid"}
    vectors, quarantine, d = libsvm.parse_lines(df)
    assert d == 3
    got = {r.line_id: (r.label, r.features) for r in vectors.collect()}
    assert got == {1: (1.0, [0.5, 0.0, 2.0]), 2: (-1.0, [0.0, 1000.0, 0.0]), 10: (1.0, [0.0, 0.0, 0.0])}
    assert sorted(r.line_id for r in quarantine.collect()) == [6, 7, 8, 9, 11]


def test_vector_edge_cases(spark):
    from pyspark.sql import functions as F

    from riverbend.functions.vectors import binary_label
    from riverbend.operators import vectors as vops

    schema = "vec_id long, split string, label double, features array<double>"
    mixed = spark.createDataFrame([(1, "train", 1.0, [1.0, 2.0]), (2, "test", 0.0, [1.0])], schema)
    with pytest.raises(Exception):
        vops.dimension_check(mixed).collect()
    none = spark.createDataFrame([(1, "train", 1.0, None)], schema)
    with pytest.raises(Exception):
        vops.dimension_check(none).collect()

    odd = spark.createDataFrame(
        [(1, "test", None, [1.0, 2.0]), (2, "test", 1.0, [float("nan"), 0.0]), (3, "test", 1.0, [None, 1.0])], schema
    )
    valid = vops.valid_vectors(odd, 2)
    assert valid.count() == 0
    assert tuple(vops.element_sums(valid, 2).first()) == (0, [0.0, 0.0])
    with pytest.raises(Exception):
        vops.element_means(valid.where(F.col("split") == "train"), 2).collect()

    labels = spark.createDataFrame([(float("nan"),), (None,), (2.0,), (0.0,), (-1.0,)], "label double")
    assert [r.y for r in labels.select(binary_label("label").alias("y")).collect()] == [-1.0, None, 1.0, -1.0, -1.0]
