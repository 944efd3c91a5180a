"""A user-written, replayable stream source of text lines (Python Data Source API).

An offset is an ingest time: micro-batch ``(start, end]`` holds the rows ingested after
``start`` and up to ``end``, so an offset means the same rows however much the table has grown
since. New rows must carry later ingest times than those already read. Rows without an ingest
time belong to the first micro-batch.

The table is a Parquet file or a folder of them. Every row group with rows of the range is one
input partition, which emits them in ingest order. Row groups out of range are not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "riverbend_text_lines"
SCHEMA = "line_id bigint, source string, event_ts timestamp, ingest_ts timestamp, words string"
# The offset before all rows.
START = -(1 << 63)


class RowGroup(InputPartition):
    """One row group of a file, and the range of ingest times to emit."""

    def __init__(self, files, path: str, group: int, start: int, end: int):
        self.files, self.path, self.group, self.start, self.end = files, path, group, start, end


def _micros(moment: dt.datetime) -> int:
    epoch = dt.datetime(1970, 1, 1, tzinfo=moment.tzinfo and dt.timezone.utc)
    return (moment - epoch) // dt.timedelta(microseconds=1)


class TextLinesStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.spans: dict[tuple[str, int], tuple] = {}

    def _span(self, files, path: str, group: int, stats) -> tuple:
        """First and last ingest time of a row group in microseconds, and whether some are missing."""
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        if stats is not None and stats.has_min_max and stats.has_null_count:
            return _micros(stats.min), _micros(stats.max), stats.null_count > 0
        if (path, group) not in self.spans:
            # Older timestamp formats come without statistics: read the one column, once.
            with files.open_input_file(path) as file:
                times = pq.ParquetFile(file).read_row_group(group, columns=["ingest_ts"]).column(0)
            ends = pc.min_max(times.cast(pa.timestamp("us", "UTC")).cast(pa.int64()))
            self.spans[path, group] = ends["min"].as_py(), ends["max"].as_py(), times.null_count > 0
        return self.spans[path, group]

    def _row_groups(self):
        """``(files, path, group, first, last, missing)`` of every row group, see :meth:`_span`."""
        import pyarrow.dataset as ds

        table = ds.dataset(self.path, format="parquet")
        for fragment in table.get_fragments():
            meta = fragment.metadata
            column = meta.schema.names.index("ingest_ts")
            for group in range(meta.num_row_groups):
                stats = meta.row_group(group).column(column).statistics
                yield table.filesystem, fragment.path, group, *self._span(table.filesystem, fragment.path, group, stats)

    def initialOffset(self) -> dict:
        return {"ingested": START}

    def latestOffset(self) -> dict:
        # Rows without any ingest time still make a first micro-batch.
        last = [START + 1 if g[4] is None else g[4] for g in self._row_groups()]
        return {"ingested": max(last, default=START)}

    def partitions(self, start: dict, end: dict):
        start, end = start["ingested"], end["ingested"]
        found = [
            (START if first is None else first, RowGroup(files, path, group, start, end))
            for files, path, group, first, last, missing in self._row_groups()
            if (first is not None and last > start and first <= end) or (missing and start == START)
        ]
        return [group for _, group in sorted(found, key=lambda f: f[0])]

    def read(self, partition: RowGroup):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        moment = pa.timestamp("us", "UTC")
        schema = pa.schema([("line_id", pa.int64()), ("source", pa.string()), ("event_ts", moment),
                            ("ingest_ts", moment), ("words", pa.string())])
        with partition.files.open_input_file(partition.path) as file:
            table = pq.ParquetFile(file).read_row_group(partition.group, columns=schema.names)
        table = table.select(schema.names).cast(schema)
        ingested = table.column("ingest_ts").cast(pa.int64())
        inside = pc.and_(pc.greater(ingested, partition.start), pc.less_equal(ingested, partition.end))
        table = table.filter(pc.fill_null(inside, partition.start == START))
        yield from table.sort_by([("ingest_ts", "ascending"), ("line_id", "ascending")]).to_batches(max_chunksize=10_000)

    def commit(self, end: dict) -> None:
        return None


class TextLinesSource(DataSource):
    """Stream source ``riverbend_text_lines`` over a stored text-lines table."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TextLinesStreamReader:
        return TextLinesStreamReader(self.options)


def read_text_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Register the source and open a stream over the text lines stored at ``path``.

    The source classes travel to the Python workers by value, so executors need not have
    this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TextLinesSource)
    return spark.readStream.format(SOURCE_NAME).option("path", path).load()


def custom_source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line emitted once through the custom source, read back from a file sink."""
    from riverbend.session import job_dir, table_path
    from riverbend.streaming.runner import read_back, run_available

    stream = read_text_lines_stream(spark, table_path(tables_dir, "text_lines"))
    root = job_dir(spark, "custom-source")
    run_available(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
                  .format("parquet").option("path", f"{root}/out"))
    return read_back(spark, f"{root}/out")
