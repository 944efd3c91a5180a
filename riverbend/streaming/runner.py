"""Running streaming queries to the end of their available input."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riverbend.session import job_dir, parallelism, read_table


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until all input is processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def stage_replay(spark: SparkSession, tables_dir: str, name: str, order: list[str], ranges: int) -> tuple[str, int]:
    """Copy a table, cut into ``ranges`` along ``order``, for a file stream to replay.

    Returns the folder, below the shared checkpoint folder, and the number of files per range: a
    stream with that ``maxFilesPerTrigger`` replays one range per micro-batch, in order. The ranges
    are written one after the other, because a file stream takes files in order of modification
    time. Each is written, and later read, by as many tasks as it has files.
    """
    path, staged = job_dir(spark, f"replay-{name}"), job_dir(spark, f"ranges-{name}")
    table, tasks = read_table(spark, tables_dir, name), parallelism(spark)
    cut = table.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    cut.write.partitionBy("_range").parquet(staged)
    stored = spark.read.schema(f"{table._jdf.schema().toDDL()}, _range int").parquet(staged)
    sizes = dict(stored.groupBy("_range").count().collect())  # one row per range
    # Far fewer files than rows: dealt out in turn, every file gets some, so all ranges have as many.
    files = max(1, min(tasks, min(sizes.values(), default=0) // 1000))
    for i in sorted(sizes) or [0]:
        part = stored.where(F.col("_range") == i).drop("_range").repartition(files).sortWithinPartitions(*order)
        part.write.mode("append").parquet(path)
        time.sleep(0.05)
    return path, files


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet sink folder."""
    return spark.read.parquet(path)
