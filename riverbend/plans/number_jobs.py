"""Jobs over ``number_lists``: integer lists stored one element per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbend.operators import numbers as ops
from riverbend.session import read_table


def _numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lists")


def even_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an even number, duplicates kept."""
    return ops.keep_even(_numbers(spark, tables_dir))


EVEN_NUMBERS_SQL = "SELECT num_id, list_id, pos, n FROM number_lists WHERE n % 2 = 0"


def five_smallest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five smallest numbers over all lists, ascending."""
    return ops.smallest(_numbers(spark, tables_dir), k=5)


FIVE_SMALLEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n, num_id) AS INTEGER) AS rank, n
FROM number_lists WHERE n IS NOT NULL ORDER BY n, num_id LIMIT 5
"""


def sum_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of every number; 0 when there are none."""
    return ops.total(_numbers(spark, tables_dir))


SUM_ALL_SQL = "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM number_lists"


def sum_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the numbers of each list."""
    return ops.total_per_list(_numbers(spark, tables_dir))


SUM_PER_LIST_SQL = "SELECT list_id, CAST(sum(n) AS BIGINT) AS total FROM number_lists GROUP BY list_id"

# DuckDB: divisor sum of n through divisor pairs up to the square root.
_SIGMA_SQL = (
    "CASE WHEN n >= 1 THEN list_sum(list_transform("
    "list_filter(range(1, CAST(floor(sqrt(n)) AS BIGINT) + 1), lambda d: n % d = 0), "
    "lambda d: CASE WHEN d * d = n THEN d ELSE d + n // d END)) ELSE 0 END"
)


def divisor_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list, the sum of each number's divisor sum."""
    return ops.divisor_total_per_list(_numbers(spark, tables_dir))


DIVISOR_SUMS_SQL = f"""
SELECT list_id, CAST(coalesce(sum({_SIGMA_SQL}), 0) AS BIGINT) AS divisor_total
FROM number_lists GROUP BY list_id
"""


def list_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list: rows, evens, five smallest, sum and divisor-sum total in one job."""
    return ops.list_summary(_numbers(spark, tables_dir))


LIST_SUMMARIES_SQL = f"""
SELECT list_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE n % 2 = 0) AS evens,
       coalesce(list_slice(list(n ORDER BY n, num_id) FILTER (WHERE n IS NOT NULL), 1, 5), []) AS smallest,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
       CAST(coalesce(sum({_SIGMA_SQL}) FILTER (WHERE n IS NOT NULL), 0) AS BIGINT) AS divisor_total
FROM number_lists GROUP BY list_id
"""


def running_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each list in list order, one row per element."""
    out = ops.running_total(_numbers(spark, tables_dir))
    return out.select("num_id", "list_id", "pos", "running")


RUNNING_SUMS_SQL = """
SELECT num_id, list_id, pos,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY list_id ORDER BY pos, num_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM number_lists
"""
