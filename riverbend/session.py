"""Session helpers: table paths, schemas and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the tables the jobs read. Readers always pass a schema, so a
# stream read needs no inference and a batch read fails loudly on drift.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "text_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("event_ts", T.TimestampType()),
            T.StructField("ingest_ts", T.TimestampType()),
            T.StructField("words", T.StringType()),
        ]
    ),
    "word_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("modified_ts", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "retract_messages": T.StructType(
        [
            T.StructField("msg_id", T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField("is_add", T.BooleanType()),
            T.StructField("word", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    ),
    "survival_records": T.StructType(
        [
            T.StructField("rec_id", T.LongType()),
            T.StructField("age", T.StringType()),
            T.StructField("op_year", T.StringType()),
            T.StructField("nodes", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "svm_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "labeled_vectors": T.StructType(
        [
            T.StructField("vec_id", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("features", T.ArrayType(T.DoubleType())),
        ]
    ),
    "number_lists": T.StructType(
        [
            T.StructField("num_id", T.LongType()),
            T.StructField("list_id", T.LongType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("n", T.IntegerType()),
        ]
    ),
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("props", T.StringType()),
        ]
    ),
    "orders": T.StructType(
        [
            T.StructField("o_orderkey", T.LongType()),
            T.StructField("o_custkey", T.LongType()),
            T.StructField("o_orderstatus", T.StringType()),
            T.StructField("o_totalprice", T.DoubleType()),
            T.StructField("o_orderdate", T.TimestampNTZType()),
            T.StructField("o_orderpriority", T.StringType()),
        ]
    ),
    "lineitem": T.StructType(
        [
            T.StructField("l_orderkey", T.LongType()),
            T.StructField("l_partkey", T.LongType()),
            T.StructField("l_suppkey", T.LongType()),
            T.StructField("l_linenumber", T.IntegerType()),
            T.StructField("l_quantity", T.DoubleType()),
            T.StructField("l_extendedprice", T.DoubleType()),
            T.StructField("l_discount", T.DoubleType()),
            T.StructField("l_tax", T.DoubleType()),
            T.StructField("l_returnflag", T.StringType()),
            T.StructField("l_linestatus", T.StringType()),
            T.StructField("l_shipdate", T.TimestampNTZType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema (or the file's own when undeclared).

    Every job starts here, so this also makes sure that its checkpoints have a folder.
    """
    shared_dir(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream read of one table with its declared schema.

    A table stored as a folder streams its files as they land. A table stored as a single
    file is read by listing its parent folder with a file-name filter, because the file
    stream source needs a folder to watch.
    """
    shared_dir(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Asked of the table's own store, which need not be a local one.
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path)
        )
    return reader.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Stream checkpoints, sink folders and lineage cuts all live below it, so that any
    executor or a restarted driver can reach them. A session that names no folder gets one
    inside its warehouse, which is shared as well; nothing machine-local is used.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(found)
    return found


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/riverbend/{job}-{uuid.uuid4().hex[:12]}"


def parallelism(spark: SparkSession) -> int:
    """Default parallelism of the session, used where a job needs a block or part count."""
    return max(1, int(spark.sparkContext.defaultParallelism))


def temp_view(df: DataFrame, base: str) -> str:
    """Register ``df`` under a fresh temporary view name starting with ``base`` and return it.

    Fresh names keep library jobs from replacing views the caller registered.
    """
    name = f"{base}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name
