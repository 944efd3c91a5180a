"""Exact k-nearest-neighbour search without pairing every query with every candidate.

Cuts at quantiles split the candidates into leaves of similar size, so dense regions get small
leaves, and an outlier stretches one leaf only. The cuts are planned on a sample; the box that
each leaf fills is then measured over all candidates.

1. A query searches its own leaf, with the leaves beside it where that holds fewer than ``k``.
2. The k-th distance found bounds the true one. All other leaves whose box comes that near are
   searched as well, which makes the result exact.

Of candidates with equal features only the ``k`` smallest ids can be in a result, so the others
are dropped first. Leaves and queries are compared in blocks of bounded size, and a task
returns at most ``k`` rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbend.operators.ordering import smallest_per_key

# Candidates per leaf, the largest number of leaves (beyond it, leaves grow), and the sampled
# rows per leaf that the cuts are planned on.
LEAF_ROWS, MAX_LEAVES, SAMPLE_PER_LEAF = 512, 1 << 14, 16
# Candidates and queries that one group of work compares.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 13

_FOUND = "query_id long, neighbor_id long, distance double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float).reshape(len(vectors), -1 if len(vectors) else 0)


class LeafTree:
    """Cuts of a vector space into numbered leaves; the leaves below a node are consecutive."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.nodes: list[list] = []  # dimension and place of the cut, children, first and last leaf
        self.leaves = 0
        self._grow(sample, max(2, len(sample) // leaves))
        self.axis, self.cut, self.left, self.right, self.first, self.last = (np.array(x) for x in zip(*self.nodes))

    def _grow(self, rows: np.ndarray, size: int) -> int:
        number, first = len(self.nodes), self.leaves
        self.nodes.append([])
        axis, cut, left, right = 0, 0.0, -1, -1
        for j in np.argsort(rows.min(axis=0) - rows.max(axis=0), kind="stable") if len(rows) > size else ():
            middle, top = np.median(rows[:, j]), rows[:, j].max()
            place = middle if middle < top else rows[rows[:, j] < top, j].max(initial=-math.inf)
            above = rows[:, j] > place
            # A cut next to a frequent value can leave one side almost empty; another dimension may do.
            if min(above.sum(), len(rows) - above.sum()) >= size / 2:
                axis, cut = int(j), float(place)
                left, right = self._grow(rows[~above], size), self._grow(rows[above], size)
                break
        else:
            self.leaves += 1
        self.nodes[number] = [axis, cut, left, right, first, self.leaves]
        return number

    def measure(self, counts: np.ndarray, low: np.ndarray, high: np.ndarray, block_rows: int) -> None:
        """Take every leaf's row count and box; leaves without rows have a box from inf to -inf."""
        upto = np.concatenate([[0], np.cumsum(counts)])
        self.rows = upto[self.last] - upto[self.first]
        self.low = np.stack([low[a:b].min(axis=0) for a, b in zip(self.first, self.last)])
        self.high = np.stack([high[a:b].max(axis=0) for a, b in zip(self.first, self.last)])
        self.blocks = np.maximum(1, -(-counts // block_rows))
        self.block_start = np.cumsum(self.blocks) - self.blocks

    def descend(self, x: np.ndarray, min_rows: int = 0) -> np.ndarray:
        """The lowest node around each vector that holds ``min_rows`` rows; by default its leaf."""
        node = found = np.zeros(len(x), int)
        while (inner := self.left[node] >= 0).any():
            above = x[np.arange(len(x)), self.axis[node]] > self.cut[node]
            node = np.where(inner, np.where(above, self.right[node], self.left[node]), node)
            found = np.where(self.rows[node] >= min_rows, node, found) if min_rows else node
        return found

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and leaf whose box is no farther away than the vector's radius."""
        row, node, found = np.arange(len(x)), np.zeros(len(x), int), []
        while len(row):
            gap = np.maximum(np.maximum(self.low[node] - x[row], x[row] - self.high[node]), 0.0)
            near = np.sqrt((gap**2).sum(axis=1)) <= radius[row] * (1 + 1e-9)
            row, node = row[near], node[near]
            inner = self.left[node] >= 0
            found.append(np.stack([row[~inner], self.first[node[~inner]]]))
            row, node = np.tile(row[inner], 2), np.concatenate([self.left[node[inner]], self.right[node[inner]]])
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
        return pairs[0], pairs[1]

    def visits(self, x: np.ndarray, k: int, radius: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of vector and leaf of the first search or, given its k-th distances, of the second."""
        home = self.descend(x, k)
        first, last = self.first[home], self.last[home]
        if radius is None:
            row = np.repeat(np.arange(len(x)), last - first)
            return row, np.arange(len(row)) - np.repeat(np.cumsum(last - first) - last, last - first)
        row, leaf = self.within(x, radius)
        new = (leaf < first[row]) | (leaf >= last[row])
        return row[new], leaf[new]


def nearest_rows(x: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector of ``x`` its ``k`` nearest ``rows``: numbers of both and the distance."""
    squares = np.zeros((len(x), len(rows)))
    for j in range(x.shape[1]):
        squares += (x[:, j, None] - rows[None, :, j]) ** 2
    distance = np.sqrt(squares)
    limit = np.partition(distance, k - 1, axis=1)[:, k - 1 : k] if len(rows) > k else np.inf
    i, j = np.nonzero(distance <= limit)
    order = np.lexsort((ids[j], distance[i, j], i))
    i, j = i[order], j[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[kept], j[kept], distance[i[kept], j[kept]]


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _plan_leaves(candidates: DataFrame, n: int) -> LeafTree:
    """Leaves for ``n`` candidates (``neighbor_id, x``), measured over all of them."""
    leaves = min(MAX_LEAVES, math.ceil(n / LEAF_ROWS))
    share = F.pmod(F.xxhash64("neighbor_id", "x"), F.lit(1_000_000)) / 1e6
    sample = _matrix(candidates.where(share < leaves * SAMPLE_PER_LEAF / n).select("x").toPandas()["x"])
    tree = LeafTree(sample, leaves)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                by_leaf = pd.DataFrame(x).groupby(tree.first[tree.descend(x)])
                low, high, rows = by_leaf.min(), by_leaf.max(), by_leaf.size()
                yield pd.DataFrame({"leaf": rows.index, "n": rows.to_numpy(), "low": list(low.to_numpy()), "high": list(high.to_numpy())})

    d = sample.shape[1]
    ends = lambda pick, c: F.array(*[pick(F.col(c)[j]) for j in range(d)]).cast("array<double>").alias(c)
    boxes = candidates.mapInPandas(place, "leaf int, n long, low array<double>, high array<double>")
    boxes = boxes.groupBy("leaf").agg(F.sum("n").alias("n"), ends(F.min, "low"), ends(F.max, "high")).collect()
    counts, low, high = np.zeros(tree.leaves, int), np.full((tree.leaves, d), np.inf), np.full((tree.leaves, d), -np.inf)
    for box in boxes:
        counts[box["leaf"]], low[box["leaf"]], high[box["leaf"]] = box["n"], box["low"], box["high"]
    tree.measure(counts, low, high, BLOCK_ROWS)
    return tree


def exact_knn(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id",
              features: str = "features") -> DataFrame:
    """``query_id, rank, neighbor_id, distance`` for the ``k`` nearest candidates of each query.

    Ties in distance go to the smaller candidate id. Features are finite and of one length.
    """
    q = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(features).alias("x"))
    c = candidates.select(F.col(id_col).cast("long").alias("neighbor_id"), F.col(features).alias("x"))
    c = smallest_per_key(c, ["x"], "neighbor_id", "neighbor_id", k).drop("rank").checkpoint()
    n = c.count()
    if n == 0:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, neighbor_id long, distance double")
    tree = _plan_leaves(c, n)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaf = tree.first[tree.descend(_matrix(batch["x"]))]
                batch["part"] = tree.block_start[leaf] + batch["neighbor_id"].to_numpy() % tree.blocks[leaf]
                yield batch

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.iloc[at : at + 1024]
                row, leaf = tree.visits(_matrix(some["x"]), k, some["kth"].to_numpy() if "kth" in some else None)
                times = tree.blocks[leaf]
                row, start = np.repeat(row, times), np.repeat(tree.block_start[leaf] - np.cumsum(times) + times, times)
                found = some[["query_id", "x"]].iloc[row]
                yield found.assign(part=start + np.arange(len(row)))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "neighbor_id": [], "distance": []})]
        if len(held):
            x, rows, ids = _matrix(asked["x"]), _matrix(held["x"]), held["neighbor_id"].to_numpy()
            step = max(1, 4_000_000 // len(held))
            for at in range(0, len(x), step):
                i, j, distance = nearest_rows(x[at : at + step], rows, ids, k)
                found.append(pd.DataFrame({"query_id": asked["query_id"].to_numpy()[at + i], "neighbor_id": ids[j], "distance": distance}))
        return pd.concat(found[1:] or found)

    placed = c.mapInPandas(place, "neighbor_id long, x array<double>, part long")

    def search(asking: DataFrame) -> DataFrame:
        visits = asking.mapInPandas(visit, "query_id long, x array<double>, part long")
        load = visits.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("query_id", "x"), F.col("blocks")).cast("int").alias("block")
        asked = visits.join(load, "part").select("query_id", "x", "part", block)
        every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        held = placed.join(load, "part").select("neighbor_id", "x", "part", every_block)
        return asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInPandas(compare, _FOUND)

    near = _top_k(search(q), k).drop("rank").checkpoint()
    kth = near.groupBy("query_id").agg(F.max("distance").alias("kth"))
    found = near.unionByName(search(q.join(kth, "query_id")))
    return _top_k(found, k).select("query_id", F.col("rank").cast("int"), "neighbor_id", "distance")
