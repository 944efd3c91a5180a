"""Near-duplicate vectors: sign hashing, exact verification, connected components.

Vectors are hashed by the signs of random projections, in several tables. Vectors that share
a bucket of some table are compared by exact cosine in double precision. A bucket is never
gathered whole: it is cut into blocks of bounded size, and each pair of blocks is one group of
work. A pair that meets in several tables is counted in the first one only, so direct links
need no list of pairs: tasks return counts per vector and a spanning forest of their links.

Equal vectors are folded into one first, with their number, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.components import connected_components, union_rows
from riverbend.session import job_dir, read_table

MIN_COSINE = 0.9
# Expected number of unrelated vectors per bucket; the number of sign bits follows from it.
BUCKET_ROWS = 512
# Chance that a pair exactly at the smallest cosine meets in some table; closer pairs meet more
# often. The number of tables follows from it.
RECALL = 0.995
# Vectors per block of a large bucket: a group of work holds two blocks.
BLOCK_ROWS = 2048


def sign_codes(vectors: np.ndarray, bits: int, tables: int, seed: int = 11) -> np.ndarray:
    """One ``bits``-bit code per vector (row) and table (column)."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _usable(vector: str) -> Column:
    """Whether a vector can have a cosine: no null, NaN or infinite component, and not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
) -> DataFrame:
    """One row per row of ``vectors``: ``id, n_links, component_id``.

    ``n_links`` counts the other rows found within ``min_cosine``, ``component_id`` is the
    smallest id reachable over such links. Vectors that are null, zero or hold a null or
    non-finite component link with nothing, nor do vectors of different lengths.
    """
    spark = vectors.sparkSession
    path = job_dir(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    # Adding zero turns negative zeros into positive ones, so equal vectors are equal groups.
    usable = rows.where(_usable("v")).withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))
    folded = usable.groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    folded.write.parquet(f"{path}/folded")
    folded = spark.read.schema(folded.schema).parquet(f"{path}/folded")
    count = folded.count()
    bits = max(1, math.ceil(math.log2(max(count, 1) / BUCKET_ROWS)))
    same_bits = (1 - math.acos(min_cosine) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - same_bits))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                codes = sign_codes(np.stack(part["v"].to_numpy()), bits, tables)
                yield pd.DataFrame({"rep": part["rep"].to_numpy(), "size": size, "codes": list(codes)})

    codes = folded.select("rep", "v").mapInPandas(hashed, "rep long, size int, codes array<long>")
    codes.write.parquet(f"{path}/codes")
    codes = spark.read.schema("rep long, size int, codes array<long>").parquet(f"{path}/codes")
    buckets = codes.select("rep", "size", F.posexplode("codes").alias("t", "code"))
    sizes = buckets.groupBy("size", "t", "code").agg(F.count("*").alias("n")).where("n > 1")
    blocks = sizes.select("size", "t", "code", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    # Work groups: the pairs of blocks a row's own block takes part in.
    placed = buckets.join(blocks, ["size", "t", "code"]).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    tasks = placed.select(
        "rep", "size", "t", "code", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("rep", "size", "t", "code", "own", F.least("own", "other").alias("b1"), F.greatest("own", "other").alias("b2"))
    work = tasks.join(folded, "rep").join(codes.select("rep", "codes"), "rep")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        table, b1, b2 = key[1], key[3], key[4]
        group = group.sort_values("rep")
        unit = np.stack(group["v"].to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps the squares of the norm finite
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        code = np.stack(group["codes"].to_numpy())
        own, ids, copies = (group[c].to_numpy() for c in ("own", "rep", "copies"))
        first, second = np.flatnonzero(own == b1), np.flatnonzero(own == b2)
        links, pairs = np.zeros(len(ids), np.int64), []
        for start in range(0, len(first), 512):
            rows = first[start : start + 512]
            i, j = np.nonzero(unit[rows] @ unit[second].T >= min_cosine)
            i, j = rows[i], second[j]
            keep = (i < j) if b1 == b2 else np.ones(len(i), bool)
            i, j = i[keep], j[keep]
            # Pairs that an earlier table has brought together are counted there.
            keep = ~(code[i, :table] == code[j, :table]).any(axis=1)
            i, j = i[keep], j[keep]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            pairs.append(union_rows(i, j, len(ids)))
        root = union_rows(*np.concatenate([np.stack([p, np.arange(len(ids))]) for p in pairs], axis=1), len(ids))
        linked = (links > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"rep": ids[linked], "links": links[linked], "to": ids[root[linked]]})

    found = work.groupBy("size", "t", "code", "b1", "b2").applyInPandas(compare, "rep long, links long, to long")
    found.write.parquet(f"{path}/found")
    found = spark.read.schema("rep long, links long, to long").parquet(f"{path}/found")
    components = connected_components(found.where("rep <> to").select(F.col("rep").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    per_vector = (
        folded.join(counts, "rep", "left")
        .join(components.withColumnRenamed("id", "rep"), "rep", "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id"))
    )
    members = usable.join(per_vector, "v").select("id", "n_links", "component_id")
    rest = rows.select("id", "v").where(~_usable("v"))
    return members.unionByName(rest.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings; one vector of each component is kept."""
    linked = link_vectors(read_table(spark, tables_dir, "embeddings"))
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
