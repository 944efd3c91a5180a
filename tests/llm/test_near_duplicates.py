"""Near-duplicate operators against comparisons of all pairs. All rows are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from riverbend.llm import near_vectors, shingle_join
from riverbend.llm.components import connected_components


def _components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (101, 100)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("words,percent,task", [(3, 90, 4_000_000), (5, 80, 4_000_000), (2, 50, 400)])
def test_similar_documents_equal_all_pairs(spark, monkeypatch, words, percent, task):
    monkeypatch.setattr(shingle_join, "TASK_SHINGLES", task)  # the small one cuts families into blocks
    rng = random.Random(words)
    base = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 70))] for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "one two"]
    for _ in range(130):
        t = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            t[rng.randrange(len(t))] = f"w{rng.randint(0, 400)}"
        texts.append(" ".join(t).upper() if rng.random() < 0.2 else " ".join(t))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = _components(range(len(sets)), linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    got = shingle_join.similar_documents(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_texts_that_share_an_id_keep_their_links(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(1, first + " x"), (3, first), (3, second), (3, second), (7, second + " y"), (9, "alone here")]
    got = {(r.doc_id, r.component_id) for r in shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1), (3, 1), (7, 1), (9, 9)}


def test_chunks_of_many_partitions_do_not_meet_in_one_bucket(spark, monkeypatch):
    docs = [(i, b"0" * 16, shingle_join.shingle_hashes(f"a b c d e f {i}", 3)) for i in range(5)]
    packed = pd.concat([shingle_join._pack(docs, part << 32, bits=3).to_pandas() for part in range(40)])
    assert packed.groupby("bucket")["docs"].count().max() == 1
    monkeypatch.setattr(shingle_join, "BUCKET_SHINGLES", 50)  # several buckets for few texts
    rows = [(i, " ".join(f"w{i % 30}x{k}" for k in range(20))) for i in range(90)]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(7, "doc_id")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 30 for i in range(90)}


def test_packing_a_chunk_takes_little_memory_and_few_rows():
    rng = np.random.default_rng(6)
    docs = [(i, b"0" * 16, np.unique(rng.integers(0, 1 << 63, 700).astype(np.uint64))) for i in range(shingle_join.CHUNK_SHINGLES // 700)]
    for bits in (0, 6, 12):
        tracemalloc.start()
        packed = shingle_join._pack(docs, 0, bits)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40e6 and packed.num_rows <= 2**bits + 1
    few = [(i, b"0" * 16, shingle_join.shingle_hashes(f"a b c d e f {i}", 3)) for i in range(5)]
    assert shingle_join._pack(few, 0, 18).num_rows <= len(np.unique(np.concatenate([s for *_, s in few]))) + 1


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 40)  # cuts buckets into blocks
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(20, 16))
    v = centers[rng.integers(0, 20, 150)] + rng.normal(size=(150, 16)) * rng.choice([0, 0.1, 0.3], 150)[:, None]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    got = near_vectors.link_vectors(spark.createDataFrame(rows + [(1000 + i, x) for i, x in enumerate(odd)], "vec_id long, embedding array<double>"), recall=0.9999999)
    got = {r.id: (r.n_links, r.component_id) for r in got.collect()}
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (u @ u.T >= 0.9) & ~np.eye(len(v), dtype=bool)
    want = _components(range(len(v)), list(zip(*np.nonzero(near))))
    assert {i: got[i] for i in range(len(v))} == {i: (near[i].sum(), want[i]) for i in range(len(v))}
    assert all(got[1000 + i] == (0, 1000 + i) for i in range(len(odd)))


def test_nothing_to_compare(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
