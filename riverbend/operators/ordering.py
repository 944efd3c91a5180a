"""Order-dependent building blocks that stay distributed and skew-safe.

Spark has no global row order, so operators that number rows or accumulate "so far" take
explicit ordering columns. Two patterns recur:

* :func:`global_offsets` -- an exclusive prefix sum over one global order (a ``zipWithIndex``
  with weights). Rows are range-partitioned by the order and sorted and summed inside their
  part, the part totals (one row per part) are prefix-summed, and each row adds the total
  before its part. The rows are shuffled once. A tie-break id spreads rows with equal keys -- even a group of identical copies
  holding a third of the data -- over many parts.
* :func:`keyed_running_total` -- a running sum per key. A window partitioned by the key alone
  would put a hot key in one task, so each key's rows are cut into ordered chunks; chunk
  totals are prefix-summed per key (a small table) and rows only need a window inside their
  chunk, whose size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Default rows per chunk for keyed running totals: bounds the largest window partition.
DEFAULT_CHUNK_ROWS = 1 << 16


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_running_max(
    df: DataFrame,
    order: list[str],
    value: str,
    parts: int | None = None,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows before this one in ``order`` (null if none).

    Same plan shape as :func:`global_offsets`: range parts, a per-part maximum, a prefix over
    the (few) part rows, and a window inside each part.
    """
    parts = parts or _shuffle_partitions(df)
    staged = df.withColumn("_tb", F.monotonically_increasing_id())
    ranged = staged.repartitionByRange(parts, *order, "_tb").withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    part_max = ranged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_before = part_max.select("_part", F.max("_pmax").over(before_part).alias("_part_before"))
    before_row = Window.partitionBy("_part").orderBy(*order, "_tb").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_before", F.max(value).over(before_row))
    joined = local.join(F.broadcast(part_before), "_part")
    best = F.greatest(F.col("_part_before"), F.col("_local_before"))
    return joined.withColumn(out, best).drop("_tb", "_part", "_part_before", "_local_before")


def _sum_before(df: DataFrame, weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the earlier rows of the same partition, as it is sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            weights = batch.column(weight).to_numpy(zero_copy_only=False)
            upto = total + np.cumsum(weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(upto - weights)], names=[*batch.schema.names, out])
            total = int(upto[-1]) if len(upto) else total

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.LongType())]))


def global_offsets(
    df: DataFrame,
    order: list[str],
    weight: Column | str | None = None,
    parts: int | None = None,
    out: str = "offset",
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (default 1) over all rows before this one in ``order``.

    Rows equal in ``order`` are placed in an arbitrary but fixed order among themselves. The
    range-partitioned rows are checkpointed to the shared checkpoint folder so that part ids
    and the tie-break stay fixed however often later stages are recomputed.
    """
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    parts = parts or _shuffle_partitions(df)
    staged = df.withColumn("_w", F.coalesce(w.cast("long"), F.lit(0))).withColumn("_tb", F.monotonically_increasing_id())
    ranged = staged.repartitionByRange(parts, *order, "_tb").sortWithinPartitions(*order, "_tb")
    if weight is None:
        # The lower 33 bits of these ids count the rows of a partition.
        ranged = ranged.withColumn("_local_off", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    else:
        ranged = _sum_before(ranged, "_w", "_local_off")
    ranged = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_tot"))
    # One row per part: a single-partition window over at most `parts` rows.
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_off = totals.select("_part", F.coalesce(F.sum("_tot").over(before_part), F.lit(0)).alias("_part_off"))

    # The part table has one row per range part, a count fixed by `parts`: safe to broadcast.
    joined = ranged.join(F.broadcast(part_off), "_part")
    return joined.withColumn(out, (F.col("_part_off") + F.col("_local_off")).cast("long")).drop(
        "_w", "_tb", "_part", "_part_off", "_local_off"
    )


def keyed_running_total(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | str,
    chunk: Column,
    out: str = "running",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this key's rows up to this one in ``order``.

    ``chunk`` must not decrease along ``order`` within a key (for example ``pos div C`` or
    ``seq div C``); it bounds how many rows one window task sees. ``inclusive=False`` sums
    only the rows strictly before. Null keys form their own group.

    Keys are carried as plain columns (a value with nulls replaced, plus a null flag), so the
    window inside chunks and the join with the chunk offsets share one hash partitioning:
    the big side is shuffled once even when the offsets table is too large to broadcast.
    """
    v = F.col(value) if isinstance(value, str) else value
    kv = [f"_kv{i}" for i in range(len(keys))]
    kn = [f"_kn{i}" for i in range(len(keys))]
    staged = df.withColumn("_v", v.cast("long")).withColumn("_chunk", chunk.cast("long"))
    for i, k in enumerate(keys):
        staged = staged.withColumn(kv[i], F.coalesce(F.col(k).cast("string"), F.lit(""))).withColumn(
            kn[i], F.col(k).isNull()
        )
    group = [*kv, *kn]

    chunk_tot = staged.groupBy(*group, "_chunk").agg(F.sum("_v").alias("_ctot"))
    before_chunk = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_off = chunk_tot.select(*group, "_chunk", F.coalesce(F.sum("_ctot").over(before_chunk), F.lit(0)).alias("_coff"))

    end = 0 if inclusive else -1
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = staged.withColumn("_inner", F.coalesce(F.sum("_v").over(in_chunk), F.lit(0)))

    joined = rows.join(chunk_off, [*group, "_chunk"])
    result = joined.withColumn(out, (F.col("_coff") + F.col("_inner")).cast("long"))
    return result.drop("_v", "_chunk", "_coff", "_inner", *group)


def smallest_per_key(
    df: DataFrame,
    keys: list[str],
    value: str,
    tiebreak: str,
    k: int,
    salt_buckets: int = 16,
) -> DataFrame:
    """The ``k`` rows with the smallest ``value`` per key (ties by ``tiebreak``), with ``rank``.

    Two stages keep a hot key from landing in one task: first the k smallest per key and
    salt bucket (the salt hashes the tie-break id), then the k smallest of those at most
    ``k * salt_buckets`` candidates per key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(tiebreak), F.lit(salt_buckets)))
    first = Window.partitionBy(*keys, "_salt").orderBy(value, tiebreak)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*keys).orderBy(value, tiebreak)
    ranked = candidates.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.drop("_salt", "_r").withColumn("rank", F.col("rank").cast("int"))


def repeat_rows(df: DataFrame, count: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count`` times (rows with count below 1 vanish); ``count`` is dropped.

    Rows with a large count are first cut into pieces of ``chunk_rows``, and the pieces are
    spread over the cluster before they expand, so one huge count does not become one task.
    """
    cols = [c for c in df.columns if c != count]
    small = df.where((F.col(count) >= 1) & (F.col(count) <= chunk_rows))
    small_out = small.select(*cols, F.explode(F.sequence(F.lit(1), F.col(count).cast("long"))).alias("_i"))

    big = df.where(F.col(count) > chunk_rows)
    pieces = big.select(
        *cols,
        F.col(count).cast("long").alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), ((F.col(count) - 1) / chunk_rows).cast("long"))).alias("_piece"),
    )
    pieces = pieces.repartition("_piece", *[F.xxhash64(*cols)])
    size = F.least(F.lit(chunk_rows).cast("long"), F.col("_n") - F.col("_piece") * chunk_rows)
    big_out = pieces.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i"))
    return small_out.unionByName(big_out).drop("_i")
