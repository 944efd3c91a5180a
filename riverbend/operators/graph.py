"""PageRank over a weighted graph, to a proven accuracy."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riverbend.session import parallelism

_STATE = "node string, out_weight double, score double, last double, change double"
# About so many ways of the graph are followed by one task.
TASK_WAYS = 1 << 20


def _settled(change: float, share: float, jump: float, damping: float, accuracy: float) -> bool:
    """Whether all later rounds together change no score by more than ``accuracy`` of it.

    ``change`` is the last round's summed change, ``share`` its largest as a share of a score. No
    later round has a larger share, and each shrinks the summed change by ``damping``. So the next
    rounds count with ``share`` each, until all that follow sum to less than half the accuracy of
    the smallest possible score, ``jump``.
    """
    left = change * damping / (1 - damping)
    rounds = math.ceil(max(0.0, math.log(max(left, 1e-300) / (jump * accuracy / 2)) / -math.log(damping)))
    return rounds * share <= accuracy / 2


def page_rank(links: DataFrame, folder: str, damping: float = 0.85, accuracy: float = 1e-3) -> DataFrame:
    """``node, out_weight, score`` for every node of ``links``; scores sum to 1.

    ``links`` holds ``node, next, weight``; a row whose ``next`` is null only names a node. Nodes
    without a way out pass their rank to all nodes alike, which is the same as leaving them out of
    the rounds and scaling the scores at the end. Rounds go on until every score is proven to be
    within ``accuracy`` of the exact one, as a share of it (see :func:`_settled`).

    The ways are dealt out by node once and stay where they are; a round moves only scores. It
    starts from that mix of the last two rounds' scores whose changes cancel best (Anderson
    acceleration), which takes a third of the rounds where parts of the graph hardly mix. Each
    round's scores are a table in ``folder``, so none is computed twice.
    """
    spark = links.sparkSession
    links.groupBy("node", "next").agg(F.sum("weight").alias("weight")).write.parquet(f"{folder}/ways")
    ways = spark.read.schema("node string, next string, weight double").parquet(f"{folder}/ways")
    leaving = ways.where("next IS NOT NULL")
    nodes = ways.selectExpr("node", "IF(next IS NULL, 0D, weight) AS weight").union(leaving.selectExpr("next", "0D"))
    nodes.groupBy("node").agg(F.sum("weight").alias("out_weight")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema("node string, out_weight double").parquet(f"{folder}/nodes")

    n = max(1, nodes.count())
    jump = (1 - damping) / n
    state = nodes.select("*", F.lit(1 / n).alias("score"), F.lit(1 / n).alias("last"), F.lit(0.0).alias("change"))
    leaving = leaving.repartition(max(parallelism(spark), ways.count() // TASK_WAYS), "node").persist()
    back, lowest = 0.0, math.inf
    for r in itertools.count():
        # No exact score is below the jump.
        start = F.greatest(F.lit(jump), F.col("score") + back * (F.col("last") - F.col("score")))
        given = state.where("out_weight > 0").select("node", (damping * start / F.col("out_weight")).alias("given"))
        got = leaving.join(given, "node").groupBy(F.col("next").alias("node")).agg(F.sum(F.col("weight") * F.col("given")).alias("got"))
        score = jump + F.coalesce("got", F.lit(0.0))
        moved = state.join(got, "node", "left").select(
            "node", "out_weight", score.alias("score"), F.col("score").alias("last"), (score - start).alias("change"), F.col("change").alias("_before")
        )
        seen, turn = Observation(), F.col("change") - F.col("_before")
        sums = {"change": F.sum(F.abs("change")), "share": F.max(F.abs("change") / F.col("score")), "total": F.sum("score"),
                "along": F.sum(F.col("change") * turn), "turn": F.sum(turn * turn)}
        moved.observe(seen, *[v.alias(k) for k, v in sums.items()]).drop("_before").write.parquet(f"{folder}/round={r}")
        state = spark.read.schema(_STATE).parquet(f"{folder}/round={r}")
        found = {k: v or 0.0 for k, v in seen.get.items()}
        # Scaling to a sum of 1 at most doubles the error.
        if _settled(found["change"], found["share"], jump, damping, accuracy / 2):
            break
        # A plain round always shrinks the change by the damping; mixing goes on only while it does so too.
        mixes = r > 0 and found["turn"] > 0 and found["change"] <= damping * lowest
        back, lowest = found["along"] / found["turn"] if mixes else 0.0, min(lowest, found["change"])
    leaving.unpersist()
    return state.select("node", "out_weight", (F.col("score") / F.lit(found["total"] or 1.0)).alias("score"))
