"""Changelogs of an aggregate: emitting them, folding them, and resolving upserts.

A changelog row is ``(is_add, payload...)``: true adds the payload row to the result, false
withdraws one copy of it. Identity is the whole payload, so folding groups by every
payload column (nulls equal to nulls, as Spark's grouping does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.operators.event_time import rank_in_key, with_neighbor
from riverbend.operators.ordering import DEFAULT_CHUNK_ROWS, keyed_running_total, repeat_rows


def sign(is_add: str = "is_add"):
    """+1 for an addition, -1 for a withdrawal."""
    return F.when(F.col(is_add), F.lit(1)).otherwise(F.lit(-1)).cast("long")


def net_changes(messages: DataFrame, payload: list[str], is_add: str = "is_add") -> DataFrame:
    """Net count per payload row: additions minus withdrawals (map-side combined)."""
    return messages.groupBy(*payload).agg(F.sum(sign(is_add)).alias("net"))


def fold_changelog(messages: DataFrame, payload: list[str], is_add: str = "is_add") -> DataFrame:
    """The bag a changelog describes: each payload row ``net`` times when ``net > 0``.

    Message order does not matter; a zero or negative net yields nothing and raises nothing.
    """
    return repeat_rows(net_changes(messages, payload, is_add), "net")


def emit_changelog(
    tokens: DataFrame, key: str = "word", seq: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Changelog of a running count per ``key`` over rows numbered by a unique ``seq``.

    The k-th occurrence of a key emits ``(true, seq, key, 1)`` when k = 1, else a withdrawal
    ``(false, seq, key, k-1)`` and an addition ``(true, seq, key, k)``. N rows over K keys
    give 2N - K messages, and folding them gives the final counts. The occurrence number is a
    chunked running count, so a hot key is spread over many tasks.
    """
    counted = keyed_running_total(
        tokens, [key], [seq], F.lit(1), F.floor(F.col(seq) / chunk_rows), out="k"
    )
    add = F.struct(F.lit(True).alias("is_add"), F.col("k").alias("cnt"))
    withdraw = F.struct(F.lit(False).alias("is_add"), (F.col("k") - 1).alias("cnt"))
    changes = F.when(F.col("k") == 1, F.array(add)).otherwise(F.array(withdraw, add))
    exploded = counted.select(F.col(seq).alias("seq"), F.col(key), F.explode(changes).alias("c"))
    return exploded.select(F.col("c.is_add").alias("is_add"), "seq", F.col(key), F.col("c.cnt").cast("long").alias("cnt"))


def resolve_upserts(
    messages: DataFrame, key: str = "word", value: str = "cnt", order: tuple[str, ...] = ("seq", "is_add", "msg_id")
) -> DataFrame:
    """Latest state per key: the last message in ``order`` decides; a withdrawal deletes.

    ``max_by`` over a struct of the ordering columns is a partial aggregate, so a hot key
    contributes one candidate per map task. Replaying messages leaves the result unchanged.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    last = messages.groupBy(key).agg(
        F.max_by(F.struct(F.col("is_add").alias("_add"), F.col(value).alias("_val")), ordering).alias("_last")
    )
    return last.where(F.col("_last._add")).select(F.col(key), F.col("_last._val").alias(value))


def lost_messages(messages: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Messages of a running count's changelog (``is_add, seq, key, value``) whose partner alone was received.

    A count that goes from k to k + 1 sends a withdrawal of k and an addition of k + 1 with one
    ``seq``, so a change is identified by ``seq``, key and k, and half a change names the missing
    half. A first count has no withdrawal. Repeated messages and null keys need no special care.
    """
    change = F.when(F.col("is_add"), F.col(value) - 1).otherwise(F.col(value))
    halves = messages.groupBy("seq", key, change.alias("_before")).agg(
        F.bool_or("is_add").alias("_added"), F.bool_or(~F.col("is_add")).alias("_withdrawn")
    )
    half = halves.where((F.col("_added") != F.col("_withdrawn")) & (F.col("_withdrawn") | (F.col("_before") >= 1)))
    found = F.when(F.col("_withdrawn"), F.col("_before") + 1).otherwise(F.col("_before"))
    return half.select("seq", F.col("_withdrawn").alias("is_add"), key, found.alias(value))


def value_history(messages: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Every value a key ever had: ``key, value, valid_from, valid_to``, the end exclusive and null for the latest.

    Within one ``seq`` additions come after withdrawals, then ``msg_id`` decides, so repeated
    messages change nothing. A withdrawal ends a value; the key then has none until its next
    addition. The next change of a key is found by its global rank, so a key with most of the
    changes is spread over tasks like any other.
    """
    last = F.max_by(F.struct("is_add", F.col(value).alias("_value")), F.struct("is_add", "msg_id")).alias("_last")
    changes = messages.groupBy(key, "seq").agg(last)
    placed = with_neighbor(rank_in_key(changes, key, ["seq"]), key, ["seq"], 1, "next_")
    return placed.where("_last.is_add").select(
        key, F.col("_last._value").alias(value), F.col("seq").alias("valid_from"), F.col("next_seq").alias("valid_to")
    )


def values_as_of(history: DataFrame, seq: int) -> DataFrame:
    """The rows of :func:`value_history` that held at position ``seq``, without their validity."""
    held = (F.col("valid_from") <= seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq))
    return history.where(held).drop("valid_from", "valid_to")
