"""Event-time operators: windows, sessions, silence alerts, row patterns and lateness.

Windows use Spark's ``window`` grouping (tumbling and sliding), which aligns to the epoch
and therefore to whole UTC hours. Operators that look at a key's neighbouring rows (the
previous or next line of a source) do not use a window partitioned by the key, because one
hot key would then land in a single task. Instead every row gets its rank in one global
order by ``(key, time, id)``; the next row of the same key is simply the row ranked one
higher, found by an equi-join on the rank, whose values are unique and spread evenly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbend.operators.ordering import global_offsets, global_running_max

HOUR = "1 hour"
MINUTE = 60_000_000  # microseconds


def interval(minutes: float) -> Column:
    return F.expr(f"INTERVAL {int(minutes * 60)} SECONDS")


def windowed_counts(df: DataFrame, ts: str, keys: list[str], size: str = HOUR, slide: str | None = None,
                    aggs: list[Column] | None = None) -> DataFrame:
    """Aggregates per key and event-time window ``[start, start + size)``; rows without time are left out.

    With ``slide`` the windows overlap and each row counts in ``size / slide`` of them.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = df.where(F.col(ts).isNotNull()).groupBy(*keys, win.alias("w"))
    aggs = aggs or [F.count(F.lit(1)).alias("lines")]
    out = grouped.agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "w")])


def rank_in_key(df: DataFrame, key: str, order: list[str], out: str = "rank") -> DataFrame:
    """Global rank in the order ``(key, *order)``; consecutive rows of a key get consecutive ranks."""
    return global_offsets(df, [key, *order], None, out=out)


def with_neighbor(ranked: DataFrame, key: str, cols: list[str], offset: int, prefix: str,
                  rank: str = "rank") -> DataFrame:
    """Attach ``cols`` of the row ``offset`` places later (earlier when negative) in the same key.

    Columns come back as ``prefix + col``; rows without such a neighbour get nulls.
    """
    other = ranked.select(
        (F.col(rank) - offset).alias("_nr"), F.col(key).alias("_nkey"), *[F.col(c).alias(prefix + c) for c in cols]
    )
    joined = ranked.join(other, ranked[rank] == other["_nr"], "left")
    same = F.col("_nkey").eqNullSafe(F.col(key))
    out = joined
    for c in cols:
        out = out.withColumn(prefix + c, F.when(same, F.col(prefix + c)))
    return out.drop("_nr", "_nkey")


def sessions(df: DataFrame, key: str, ts: str, id_col: str, gap_minutes: float) -> DataFrame:
    """Sessions per key: a row opens a new session unless it comes less than ``gap`` after the previous.

    Returns ``key, session_start, session_end (= last time + gap), lines``. Session numbers are
    a global running count of session starts, so no step gathers a key's rows in one task.
    """
    timed = df.where(F.col(ts).isNotNull()).select(key, ts, id_col)
    ranked = rank_in_key(timed, key, [ts, id_col])
    prev = with_neighbor(ranked, key, [ts], -1, "prev_")
    starts = prev.withColumn(
        "_start",
        (F.col("prev_" + ts).isNull() | (F.col(ts) >= F.col("prev_" + ts) + interval(gap_minutes))).cast("int"),
    )
    numbered = global_offsets(starts, ["rank"], "_start", out="_before")
    session = numbered.withColumn("_session", F.col("_before") + F.col("_start"))
    return session.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        (F.max(ts) + interval(gap_minutes)).alias("session_end"),
        F.count(F.lit(1)).alias("lines"),
    ).drop("_session")


def silence_alerts(df: DataFrame, key: str, ts: str, id_col: str, timeout_minutes: float) -> DataFrame:
    """Alerts for keys silent for ``timeout`` after a row.

    Each row sets a timer at ``ts + timeout``. It fires when the key's next row comes later
    than the timer, or when there is no next row and the timer is not after the largest
    time in the input. Returns ``key, last_seen, alert_at``.
    """
    timed = df.where(F.col(ts).isNotNull()).select(key, ts, id_col)
    ranked = rank_in_key(timed, key, [ts, id_col])
    nxt = with_neighbor(ranked, key, [ts], 1, "next_")
    latest = timed.agg(F.max(ts).alias("_latest"))
    timer = F.col(ts) + interval(timeout_minutes)
    fired = F.when(F.col("next_" + ts).isNotNull(), F.col("next_" + ts) > timer).otherwise(timer <= F.col("_latest"))
    # One-row side input: the largest event time.
    alerts = nxt.crossJoin(F.broadcast(latest)).where(fired)
    return alerts.select(key, F.col(ts).alias("last_seen"), timer.alias("alert_at"))


@dataclass(frozen=True)
class Step:
    """One step of a pattern: an SQL condition on a row, taken by one row or by a run of them."""

    condition: str
    repeat: bool = False


def _run_starts(ranked: DataFrame, key: str, holds: str, out: str) -> DataFrame:
    """Add ``out``: the rank at which the run of rows of this key that satisfy ``holds``, up to this row, begins."""
    before = with_neighbor(ranked, key, ["rank"], -1, "_before_")
    # A run begins after the last row that fails, or at the key's first row.
    stop = F.when(~F.col(holds), F.col("rank")).when(F.col("_before_rank").isNull(), F.col("rank") - 1)
    marked = global_running_max(before.withColumn("_stop", stop), ["rank"], "_stop", out="_stop_before")
    return marked.withColumn(out, F.greatest("_stop", "_stop_before") + 1).drop("_stop", "_stop_before", "_before_rank")


def match_steps(df: DataFrame, key: str, ts: str, id_col: str, steps: list[Step], within_minutes: float,
                order: list[str] | None = None) -> DataFrame:
    """Runs of consecutive rows of a key that take ``steps`` in turn, the last at most ``within_minutes`` after the first.

    Rows are ordered by ``order`` (by default time, then id); those without a time are left out.
    A match is found from its last row backwards: a repeated step takes all rows up to there that
    satisfy it. Matches may overlap otherwise. Returns ``key, start_ts, end_ts`` and, for step i,
    the ids of its first and last row (``first_i, last_i``) and its number of rows (``rows_i``).

    Every step back is an equi-join on the global rank, so a key with most of the rows is spread
    like any other.
    """
    order = order or [ts, id_col]
    flags = [F.coalesce(F.expr(s.condition), F.lit(False)).alias(f"_is_{i}") for i, s in enumerate(steps)]
    timed = df.where(F.col(ts).isNotNull())
    kept = list(dict.fromkeys([key, ts, id_col, *order]))
    ranked = rank_in_key(timed.select(*kept, *flags), key, order)
    for i, step in enumerate(steps):
        ranked = _run_starts(ranked, key, f"_is_{i}", f"_from_{i}") if step.repeat else ranked.withColumn(f"_from_{i}", F.col("rank"))
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    found = None
    for i in reversed(range(len(steps))):
        ends = ranked.where(f"_is_{i}").select(
            F.col(key).alias("_key"), F.col("rank").alias("_to"), F.col(f"_from_{i}").alias("_from"),
            F.col(id_col).alias(f"last_{i}"), F.col(ts).alias("_ts"),
        )
        if found is None:
            found = ends.withColumn(key, F.col("_key")).withColumn("end_ts", F.col("_ts"))
        else:
            found = found.join(ends, (F.col("_next") == F.col("_to")) & same_key)
        found = found.drop("_key", "_next")
        if steps[i].repeat:
            firsts = ranked.select(F.col("rank").alias("_from"), F.col(id_col).alias(f"first_{i}"), F.col(ts).alias("_first_ts"))
            found = found.join(firsts, "_from").withColumn("_ts", F.col("_first_ts")).drop("_first_ts")
        else:
            found = found.withColumn(f"first_{i}", F.col(f"last_{i}"))
        found = found.withColumn(f"rows_{i}", F.col("_to") - F.col("_from") + 1).withColumn("_next", F.col("_from") - 1)
        found = found.withColumn("start_ts", F.col("_ts")).drop("_to", "_from", "_ts")
    columns = [f"{name}_{i}" for i in range(len(steps)) for name in ("first", "last", "rows")]
    return found.where(F.col("end_ts") <= F.col("start_ts") + interval(within_minutes)).select(key, "start_ts", "end_ts", *columns)


def closed_before_arrival(df: DataFrame, arrival: list[str], ts: str, size: str = HOUR,
                          seen_before: Column | None = None) -> DataFrame:
    """All rows with a time, with ``window_start`` and how long their window had ended when they arrived.

    ``closed_for`` is the largest event time among rows that arrived before, minus the window's end,
    in microseconds; null for the first row. The running maximum over arrival order is a
    distributed prefix, so no task sees all rows. ``seen_before`` is the largest event time of rows
    that arrived before all of ``df``.
    """
    timed = df.where(F.col(ts).isNotNull())
    seen = global_running_max(timed, arrival, ts, out="_max_before")
    if seen_before is not None:
        seen = seen.withColumn("_max_before", F.greatest("_max_before", seen_before))
    win = F.window(ts, size)
    marked = seen.withColumn("window_start", win.start).withColumn("_window_end", win.end)
    closed_for = F.unix_micros("_max_before") - F.unix_micros("_window_end")
    return marked.withColumn("closed_for", closed_for).drop("_max_before", "_window_end")


def accepted_on_time(df: DataFrame, arrival: list[str], ts: str, delay_minutes: float, size: str = HOUR,
                     seen_before: Column | None = None) -> DataFrame:
    """All rows with a time, with ``window_start`` and whether they are ``late`` in arrival order.

    The watermark a row sees is the largest event time among rows that arrived before it,
    minus ``delay``; a row is late when its window ends at or before that watermark.
    """
    marked = closed_before_arrival(df, arrival, ts, size, seen_before)
    late = F.coalesce(F.col("closed_for") >= int(delay_minutes * MINUTE), F.lit(False))
    return marked.withColumn("late", late).drop("closed_for")


def smallest_delay(df: DataFrame, key: str, arrival: list[str], ts: str, lost_percent: int = 1, size: str = HOUR) -> DataFrame:
    """Per key the smallest watermark delay, in whole minutes, that drops at most ``lost_percent`` of its rows.

    Returns ``key, lines, delay_minutes, dropped``. A row is dropped by every delay up to the
    minutes its window had been closed for, so rows are first counted by these minutes. What a key
    keeps in one task is one count per distinct minute, however many rows it has.
    """
    marked = closed_before_arrival(df, arrival, ts, size)
    minutes = F.coalesce(F.greatest(F.floor(F.col("closed_for") / MINUTE), F.lit(-1)), F.lit(-1)).alias("_minutes")
    counts = marked.groupBy(key, minutes).agg(F.count("*").alias("_n"))
    longest_first = Window.partitionBy(key).orderBy(F.desc("_minutes"))
    # Rows that a delay of so many minutes drops; at -1, all rows of the key.
    counts = counts.withColumn("_dropped", F.sum("_n").over(longest_first))
    counts = counts.withColumn("_lines", F.sum("_n").over(Window.partitionBy(key)))
    too_many = F.col("_dropped") * 100 > F.col("_lines") * lost_percent
    return counts.groupBy(key).agg(
        F.max("_lines").alias("lines"),
        (F.max(F.when(too_many, F.col("_minutes"))) + 1).alias("delay_minutes"),
        F.coalesce(F.max(F.when(~too_many, F.col("_dropped"))), F.lit(0)).alias("dropped"),
    )
