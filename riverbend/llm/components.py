"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.session import job_dir


def union_rows(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For rows ``0..n-1`` linked pairwise by ``a`` and ``b``: each row's smallest reachable row."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a, b``): the smallest id it can reach.

    Alternating large-star and small-star steps hang every node below the smallest node it
    knows; the number of steps grows with the logarithm of the longest path. Each step is an
    aggregation and a join written to the shared folder, so no node's neighbours are gathered.
    """
    spark = links.sparkSession
    path = job_dir(spark, "components")
    schema = "a long, b long"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(schema).parquet(f"{path}/{name}")

    # Links run from the larger id ``a`` to the smaller id ``b``.
    downhill = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(*downhill).distinct(), "links")
    before = None
    for step in range(1000):
        # Every node with its neighbours; the larger ones move to the smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), f"large-{step}")
        # Every node keeps its smallest smaller neighbour; the others are hung below that one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), f"small-{step}")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    tops = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(tops)
