"""Ranked lexical search against plain scoring of all pairs. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from riverbend.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(items, docs, k):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs if doc is not None]
    documents, all_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 100 - 25 + (25 * sum(c.values()) * documents) // max(all_terms, 1)
            score = 0
            for t in _terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                    score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * length))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -low) for rank, (low, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("k,block,held", [(20, 8_000_000, 200_000), (3, 40, 5)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, k, block, held):
    monkeypatch.setattr(lexical_search, "BLOCK_LETTERS", block)  # the small one needs several blocks
    monkeypatch.setattr(lexical_search, "HELD_CANDIDATES", held)
    rng = random.Random(k)
    words = ["the", "The", "a", "été", "ÉTÉ", "x1", "naïve", "日本", "o", "of", *[f"w{i}" for i in range(40)]]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "-", "\n", "'", "\x7f", ", "]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 40]))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " .,"), (None, "the w1"), (204, "the " * 5000), (205, docs[7][1]), (206, docs[7][1])]
    items = [(i, text(rng.choice([1, 4, 12]))) for i in range(12)] + [(50, None), (51, "--"), (52, "nowhere"), (53, "the the of")]
    want = _ranked(items, docs, k)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.search(queries, frame, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == want


def test_empty_tables_give_no_rows(spark):
    docs, items = (spark.createDataFrame([(1, "some words")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.search(items, docs.limit(0)).count() == 0
    assert lexical_search.search(items.limit(0), docs).count() == 0
