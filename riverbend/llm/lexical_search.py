"""Ranked lexical search without an index: the query items are compiled, the documents are scanned.

All terms of the items go into one Aho-Corasick automaton, each guarded by a separator on both
sides, so that a document's text, read once, reports every occurrence of every term as a whole
word. A term leads to the items that hold it, and a document's scores are sums over them.

1. One scan counts the documents, their terms, and the documents that hold each item term.
2. Another scan scores. Each task keeps the best documents of every item and returns only those,
   so what is shuffled grows with the number of tasks and not with the number of matches.

Items are taken in blocks of bounded size, one pair of scans each; only a block's terms are ever
held by the cluster's driver and its tasks.

A term is a run of letters, digits and characters beyond ASCII; A-Z match their lower case. Null
texts have no terms. Rows without an id are left out. Rows that repeat an id are documents of
their own. Texts of items that share an id are one item, after equal rows are dropped. An item
without terms, or whose terms no document holds, gets no rows; neither does any item if there
are no documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.ordering import smallest_per_key
from riverbend.session import job_dir, read_table

# Letters of item texts per block.
BLOCK_LETTERS = 8_000_000
# Candidates a task holds before it keeps only the best of each item.
HELD_CANDIDATES = 200_000

_ASCII = range(128)
_FOLDED = bytes.maketrans(bytes(_ASCII), bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in _ASCII))


def folded(text: str | None) -> str:
    """The text's UTF-8 bytes, one per character: separators as spaces, A-Z in lower case, a space around."""
    return f" {(text or '').encode('utf-8', 'replace').translate(_FOLDED).decode('latin-1')} "


def split_terms(folded_text: str) -> list[str]:
    """The terms of a folded text, with repeats."""
    return [t for t in folded_text.split(" ") if t]


class ItemTerms:
    """The terms of a block of items: an automaton over them, and the items behind each term."""

    def __init__(self, items: dict[int, Counter]):
        self.items = np.array(sorted(items), np.int64)
        places: dict[str, list[tuple[int, int]]] = {}
        for i, item in enumerate(self.items.tolist()):
            for term, times in items[item].items():
                places.setdefault(term, []).append((i, times))
        self.terms = list(places)
        self.ends = np.cumsum([len(p) for p in places.values()], dtype=np.int64)
        self.item, self.times = np.array([x for p in places.values() for x in p], np.int64).reshape(-1, 2).T

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found

    def add_up(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Per item, the sum of the values of its terms, repeats included."""
        sizes = np.diff(self.ends, prepend=0)[terms]
        places = np.repeat(self.ends[terms] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        sums = np.zeros(len(self.items), np.int64)
        np.add.at(sums, self.item[places], np.repeat(values, sizes) * self.times[places])
        return sums


def term_weight(documents: int, holding: int) -> int:
    """Rare terms weigh more; a term in every document weighs nothing."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class BestDocuments:
    """The ``k`` documents of largest score per item, equal scores by smallest id."""

    def __init__(self, items: int, k: int):
        self.k, self.least, self.held = k, np.ones(items, np.int64), 0
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, doc: int, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.least)
        self.parts.append((items, np.full(len(items), doc, np.int64), scores[items]))
        self.held += len(items)
        if self.held > max(HELD_CANDIDATES, 2 * self.k * len(self.least)):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, documents and scores of what is best so far; everything else is forgotten."""
        none = np.zeros(0, np.int64)
        item, doc, score = (np.concatenate([none, *column]) for column in zip(*self.parts)) if self.parts else (none,) * 3
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.least[item[last]] = score[last]
        kept = place < self.k
        self.parts, self.held = [(item[kept], doc[kept], score[kept])], int(kept.sum())
        return self.parts[0]


def _item_blocks(items: DataFrame) -> Iterator[dict[int, Counter]]:
    """Items with their terms, in blocks of about :data:`BLOCK_LETTERS`; one item is never cut."""
    block: dict[int, Counter] = {}
    letters, rows = 0, items.where("item_id IS NOT NULL").distinct()
    for item, text in rows.repartition(F.col("item_id")).sortWithinPartitions("item_id").toLocalIterator():
        if letters > BLOCK_LETTERS and item not in block:
            yield block
            block, letters = {}, 0
        block.setdefault(item, Counter()).update(split_terms(folded(text)))
        letters += len(text or "")
    if block:
        yield block


def _count(docs: DataFrame, block: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms, and the number of documents that hold each item term."""
    n = len(block.terms)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, counts = block.automaton(), np.zeros(n + 2, np.int64)
        for batch in batches:
            for text in map(folded, batch["text"]):
                terms = len(split_terms(text))
                counts[n:] += (terms > 0, terms)
                counts[list(set(map(itemgetter(1), automaton.iter(text))))] += 1
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"term": found, "n": counts[found]})

    counts = np.zeros(n + 2, np.int64)
    for term, total in docs.select("text").mapInPandas(scan, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = total
    return int(counts[n]), int(counts[n + 1]), counts[:n]


def _score(docs: DataFrame, block: ItemTerms, k: int) -> DataFrame:
    """``item_id, doc_id, score`` of each task's best documents."""
    documents, all_terms, holding = _count(docs, block)
    weights = np.array([term_weight(documents, d) for d in holding.tolist()], np.int64)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, best = block.automaton(), BestDocuments(len(block.items), k)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].tolist(), map(folded, batch["text"])):
                found = Counter(map(itemgetter(1), automaton.iter(text)))
                if found:
                    length = 100 - 25 + 25 * len(split_terms(text)) * documents // all_terms
                    terms, tf = np.array(list(found.items()), np.int64).T
                    best.add(doc, block.add_up(terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * length))))
        item, doc, score = best.best()
        yield pd.DataFrame({"item_id": block.items[item], "doc_id": doc, "score": score})

    return docs.mapInPandas(scan, "item_id long, doc_id long, score long")


def search(items: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``)."""
    spark, path = docs.sparkSession, job_dir(docs.sparkSession, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    schema = "item_id long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _item_blocks(items):
        _score(docs, ItemTerms(block), k).write.mode("append").parquet(path)
    found = spark.read.schema(schema).parquet(path).withColumn("below", -F.col("score"))
    return smallest_per_key(found, ["item_id"], "below", "doc_id", k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item: where to look for leaked test questions."""
    return search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
