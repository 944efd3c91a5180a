"""Bounded iteration: feed a data set through a step a fixed number of times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def bulk_iterate(initial: DataFrame, step: Callable[[DataFrame, int], DataFrame], rounds: int,
                 checkpoint_every: int = 1) -> DataFrame:
    """Apply ``step(df, round)`` ``rounds`` times, starting from ``initial``.

    Lineage is cut with a reliable checkpoint every ``checkpoint_every`` rounds, so the plan
    stays short and a lost executor recomputes at most that many rounds.
    """
    current = initial
    for r in range(rounds):
        current = step(current, r)
        if checkpoint_every and (r + 1) % checkpoint_every == 0:
            current = current.checkpoint(eager=True)
    return current
