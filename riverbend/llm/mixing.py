"""Mixing sources to target weights by temperature.

A source with a share ``p`` of all tokens gets the weight ``p ** a``, normalized. The exponent
``a`` lies between 0 (every source alike) and 1 (shares as they are). It is bisected for a
target entropy and raised where a source would be repeated too often.

A source's token budget is then drawn as whole passes over its documents plus part of one
more. Each pass is its own permutation: documents are ordered by a hash of document and pass
number. The part of the last pass is everything below a cut-off hash. The cut-off is found
from token sums of hash blocks, and only the block it falls into is sorted, so a source that
holds most of the corpus is never gathered anywhere. Drawing is then one predicate per
document, without a shuffle of the texts.

Null texts have no tokens, a null source is a source of its own, and repeated rows are drawn
together. An empty table gives an empty mixture. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbend.session import job_dir, read_table

# Share of the largest possible entropy that the mixture's source weights should reach.
TARGET_EVENNESS = 0.98
# No source is passed over more often than this, on average over its documents.
MAX_PASSES = 4.0
# Hash blocks per source in the search for the cut-off; the block holding it is sorted.
BLOCKS = 1024

# Exponents tried per pass over the source totals, and how often the interval is narrowed.
_GRID, _ROUNDS = 16, 6


def token_count(text: str) -> Column:
    """Number of words in ``text``, the token measure of the budgets; zero for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(pass_no: Column, seed: int) -> Column:
    """A document's place in one pass: a hash, uniform over the non-negative longs."""
    return F.shiftrightunsigned(F.xxhash64(F.col("_key"), pass_no.cast("long"), F.lit(seed)), 1)


def choose_exponent(
    totals: DataFrame, budget: float, evenness: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES
) -> float:
    """The exponent for ``totals`` (one row per source with ``tokens`` above zero).

    The entropy of the weights falls and the largest number of passes falls as the exponent
    grows from 0 to 1. The result is the largest exponent that reaches the target evenness, or
    a larger one, at most 1, where some source would exceed ``max_passes``.
    """

    def bisect(condition) -> float:
        """Largest exponent for which a condition holds that turns false once."""
        low, high = 0.0, 1.0
        for _ in range(_ROUNDS):
            points = [low + (high - low) * i / _GRID for i in range(_GRID + 1)]
            row = totals.agg(*[condition(a).alias(f"c{i}") for i, a in enumerate(points)]).first()
            true = [i for i, ok in enumerate(row) if ok]
            at = max(true) if true else 0
            if at == _GRID or not true:
                return points[at]
            low, high = points[at], points[at + 1]
        return low

    top = totals.agg(F.max("tokens"), F.count("*")).first()
    if not top[0]:
        return 1.0
    log_t = F.log(F.col("tokens") / F.lit(float(top[0])))
    sum_w = lambda a: F.sum(F.exp(log_t * a))

    def even_enough(a: float) -> Column:
        entropy = F.log(sum_w(a)) - F.lit(a) * F.sum(F.exp(log_t * a) * log_t) / sum_w(a)
        return entropy >= F.log(F.count("*")) * evenness - 1e-12

    def too_often(a: float) -> Column:
        return F.max(F.exp(log_t * a) / F.col("tokens")) * budget / sum_w(a) > max_passes

    return max(bisect(even_enough), bisect(too_often))


def plan_mixture(
    docs: DataFrame,
    budget: int | None = None,
    evenness: float = TARGET_EVENNESS,
    max_passes: float = MAX_PASSES,
    seed: int = 7,
) -> DataFrame:
    """One row per source: ``source, tokens, weight, whole_passes, cut_off``.

    ``budget`` is the mixture's number of tokens, by default that of the corpus. A source whose
    budget exceeds ``max_passes`` even at exponent 1 is drawn ``max_passes`` times.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "mixture")
    sized = docs.select(F.col("source").alias("source"), _document_key().alias("_key"), token_count("text").alias("n"))
    # Three narrow columns are all that the search needs, so texts are read once.
    sized.write.parquet(f"{path}/sizes")
    sized = spark.read.schema(sized.schema).parquet(f"{path}/sizes")
    sized.groupBy("source").agg(F.sum("n").alias("tokens")).write.parquet(f"{path}/totals")
    totals = spark.read.schema("source string, tokens long").parquet(f"{path}/totals")
    filled = totals.where("tokens > 0")
    budget = budget if budget is not None else (filled.agg(F.sum("tokens")).first()[0] or 0)
    a = choose_exponent(filled, budget, evenness, max_passes)
    norm = filled.agg(F.sum(F.pow(F.col("tokens").cast("double"), F.lit(a)))).first()[0] or 1.0
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(a)) / norm).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, F.least(weight * float(budget) / F.col("tokens"), F.lit(float(max_passes)))).otherwise(1.0)
    whole = F.floor(F.col("_passes") + 1e-9)  # a pass that is whole but for rounding counts as whole
    shares = totals.select("source", "tokens", weight.alias("weight"), passes.alias("_passes")).select(
        "source", "tokens", "weight",
        whole.cast("int").alias("whole_passes"),
        (F.col("tokens") * F.greatest(F.col("_passes") - whole, F.lit(0.0))).alias("rest"),
    )
    shares.write.parquet(f"{path}/shares")
    shares = spark.read.schema("source string, tokens long, weight double, whole_passes int, rest double").parquet(f"{path}/shares")

    # Place of each document in its source's last, partial pass.
    placed = sized.join(shares.where("rest > 0"), sized["source"].eqNullSafe(shares["source"])).select(
        shares["source"], "n", "rest", _place(F.col("whole_passes"), seed).alias("place")
    )
    block = F.shiftright("place", 63 - BLOCKS.bit_length() + 1).alias("block")
    blocks = placed.groupBy("source", block).agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    by_block = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = blocks.select("source", "block", "n", "rest", F.sum("n").over(by_block).alias("upto"))
    edge = edge.where("upto > rest AND upto - n <= rest").select("source", F.col("block").alias("_edge"), (F.col("upto") - F.col("n")).alias("before"))
    inside = placed.select("source", "n", "rest", "place", block).alias("p").join(
        edge.alias("e"), F.expr("p.source <=> e.source AND p.block = e._edge")
    ).select("e.source", "n", "rest", "place", "before")
    by_place = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        inside.withColumn("upto", F.col("before") + F.sum("n").over(by_place))
        .groupBy("source")
        .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.col("place"))).alias("cut_off"))
    )
    plan = shares.alias("s").join(cut.alias("c"), F.expr("s.source <=> c.source"), "left").select(
        "s.source", "tokens", "weight", "whole_passes",
        # No rest: nothing of the last pass. A rest without an edge takes rounding up to the whole pass.
        F.when(F.col("rest") > 0, F.coalesce("cut_off", F.lit((1 << 63) - 1))).otherwise(F.lit(0)).cast("long").alias("cut_off"),
    )
    plan.write.parquet(f"{path}/plan")
    return spark.read.schema("source string, tokens long, weight double, whole_passes int, cut_off long").parquet(f"{path}/plan")


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def draw_mixture(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as it is drawn, with ``pass_no`` and ``position``.

    Sorting by ``position`` (0 to 1) gives the training order: every stretch of it holds the
    sources in their target weights, and each source's passes follow one another.
    """
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("pass_no", "position")]
    plan = plan.select(F.col("source").alias("_source"), "whole_passes", "cut_off")
    keyed = docs.withColumn("_key", _document_key()).alias("d")
    joined = keyed.join(plan, F.col("d.source").eqNullSafe(F.col("_source")))
    last = _place(F.col("whole_passes"), seed) < F.col("cut_off")
    times = F.col("whole_passes") + F.when(last, 1).otherwise(0)
    drawn = joined.withColumn("_times", times).where("_times > 0").select(
        *columns, "_key", "whole_passes", "cut_off", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("pass_no")
    )
    scale = float(1 << 63)
    position = (F.col("pass_no") + _place(F.col("pass_no"), seed) / scale) / (F.col("whole_passes") + F.col("cut_off") / scale)
    return drawn.withColumn("position", position).drop("_key", "whole_passes", "cut_off")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of all documents at the corpus's own size: which document, when and how often."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    drawn = draw_mixture(docs, plan_mixture(docs))
    return drawn.select("doc_id", "source", token_count("text").alias("n_tokens"), "pass_no", "position")
