"""Chat formatting from every participant's point of view.

A dialogue is rendered once per participant. That speaker's turns become the assistant's, all
others become turns of named users, and the mask marks the text to learn: the speaker's own
words with their end marker. System turns are shown to everybody and belong to nobody.

Markers inside a turn's text are broken up by a space, so no text can pass for a turn.
Turns are ordered by number, equal numbers by role and text; null numbers come first. A null
text is empty, a null role speaks as an unnamed user without a view of its own.

Dialogues of more than ``turns_per_part`` rows are rendered in parts of that many rows. Each
later part begins with the system turns said before it, equal ones once. Rows without a
conversation id form one dialogue; nothing tells which of them a system turn was meant for, so
there it stands in its own part only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.ordering import global_offsets
from riverbend.session import read_table

START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 256


def _render(turns: Column, speaker: Column) -> Column:
    """Struct of the dialogue's text and the code-point ranges ``[from, to)`` to learn."""

    def add(state: Column, turn: Column) -> Column:
        role = turn["role"]
        head = (
            F.when(role == "system", F.lit("system"))
            .when(role == speaker, F.lit("assistant"))
            .when(role.isNull(), F.lit("user"))
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(role, r"[\s<|>]+", "_")))
        )
        text = F.concat(state["text"], F.lit(START), head, F.lit("\n"))
        body = F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(END))
        begin = F.length(text)
        learn = F.when(
            (role == speaker) & (role != "system"),
            F.array(F.struct(begin.alias("begin"), (begin + F.length(body)).alias("end"))),
        ).otherwise(F.array().cast("array<struct<begin:int,end:int>>"))
        return F.struct(F.concat(text, body, F.lit("\n")).alias("text"), F.concat(state["mask"], learn).alias("mask"))

    empty = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<begin:int,end:int>>").alias("mask"))
    return F.aggregate(turns, empty, add)


def _in_parts(said: DataFrame, size: int) -> DataFrame:
    """Add ``part`` and ``place``, the order of parts and of the rows in them, and repeat system turns.

    Only dialogues of more than ``size`` rows are numbered; the others have one part, and place 0.
    """
    long = said.groupBy(F.col("conv_id").alias("_conv")).agg(F.count("*").alias("_rows")).where(F.col("_rows") > size)
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    sized = said.join(long, same, "left").drop("_conv")
    short = sized.where("_rows IS NULL").select(*said.columns, F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("place"))
    placed = global_offsets(sized.where("_rows IS NOT NULL"), ["conv_id", "turn", "role", "text"], out="_at")
    starts = placed.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_at").alias("_start"))
    placed = placed.join(starts, same).withColumn("place", F.col("_at") - F.col("_start"))
    placed = placed.withColumn("part", F.floor(F.col("place") / size))
    system = placed.where("role = 'system' AND conv_id IS NOT NULL").groupBy("conv_id", "role", "text", "_rows")
    first = system.agg(F.min("place").alias("place"), F.min("turn").alias("turn"), F.min("part").alias("_part"))
    last = F.floor((F.col("_rows") - 1) / size)
    repeated = first.where(F.col("_part") < last).withColumn("part", F.explode(F.sequence(F.col("_part") + 1, last)))
    columns = [*said.columns, "part", "place"]
    return short.unionByName(placed.select(columns)).unionByName(repeated.select(columns))


def render_views(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part: ``conv_id, speaker, part, text, mask``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    """
    said = turns.select("conv_id", "turn", "role", "text")
    parts = _in_parts(said, turns_per_part).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "role", "text"))).alias("turns")
    )
    speakers = said.where("role <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
    return views.select("conv_id", "speaker", "part", _render(F.col("turns"), F.col("speaker")).alias("view")).select(
        "conv_id", "speaker", "part", "view.text", "view.mask"
    )


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return render_views(read_table(spark, tables_dir, "conversations"))
