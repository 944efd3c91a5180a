"""Token-level operators: exploding lines into tokens and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riverbend.functions.text import normalize_piece, raw_pieces
from riverbend.operators.ordering import smallest_per_key


def explode_tokens(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``pos`` (1-based) and ``word``.

    A generator over a JVM array: no join and no Python. Rows whose text is null or holds no
    token produce nothing, which is the inner lateral join of a row with its tokens.
    """
    exploded = df.select(*keep, F.posexplode(raw_pieces(text)).alias("pos0", "piece"))
    # Normalizing after the explode keeps the per-token work in generated code.
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), normalize_piece("piece").alias("word"))


def count_words(token_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and per ``by`` columns): one row per distinct key, ``cnt`` bigint.

    The grouped count aggregates partially before the shuffle, so a hot word costs one row
    per map task, not one row per occurrence.
    """
    keys = [*(by or []), "word"]
    return token_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def word_counts(lines: DataFrame, text: str = "words") -> DataFrame:
    """Word counts of text lines: ``word, cnt``. The same plan runs on batch and streaming input."""
    return count_words(explode_tokens(lines, text, []))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words: ``rank``, ``word``, ``cnt``; ties go to the smaller word.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one small merge, so
    no full sort of the vocabulary happens.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    # At most k rows reach this window, so a single partition is fine here.
    order = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
    ranked = top.withColumn("rank", F.row_number().over(order))
    return ranked.select(F.col("rank").cast("int"), "word", "cnt")


def keywords(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each group apart: ``group, rank, word, cnt, score``.

    ``counts`` holds ``group, word, cnt``. A word scores ``cnt * ln(groups / groups with the word)``,
    so words of every group say nothing and are left out. Scores equal to nine digits after the
    point are ties, which go to the smaller word.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    total = counts.agg(F.count_distinct(group).alias("_groups"))  # one row
    scored = counts.join(spread, "word").crossJoin(F.broadcast(total)).where("_df < _groups")
    scored = scored.withColumn("score", F.col("cnt") * F.log(F.col("_groups") / F.col("_df")))
    ranked = smallest_per_key(scored.withColumn("_low", -F.round("score", 9)), [group], "_low", "word", k)
    return ranked.select(group, "rank", "word", "cnt", "score")


def rising_words(counts: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each day whose share of all words rose most: ``day, rank, word, cnt, rise``.

    ``counts`` holds ``day, word, cnt``, ``totals`` all words of a day (``day, tokens``). Only days
    that follow a day with words are compared. Rises equal to twelve digits after the point are
    ties, which go to the smaller word.
    """
    # Each count takes part in its own day and, as the earlier one, in the next.
    today = F.struct("day", "cnt", F.lit(0).cast("long").alias("before"))
    tomorrow = F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("cnt"), F.col("cnt").alias("before"))
    both = counts.select("word", F.inline(F.array(today, tomorrow)))
    both = both.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("before").alias("before"))
    earlier = totals.select(F.date_add("day", 1).alias("day"), F.col("tokens").alias("tokens_before"))
    shared = both.join(totals.join(earlier, "day"), "day")
    risen = shared.withColumn("rise", F.col("cnt") / F.col("tokens") - F.col("before") / F.col("tokens_before"))
    risen = risen.withColumn("_low", -F.round("rise", 12)).where("_low < 0")
    return smallest_per_key(risen, ["day"], "_low", "word", k).select("day", "rank", "word", "cnt", "rise")


def word_successors(lines: DataFrame, text: str = "words") -> DataFrame:
    """One row per token with the token right after it in its line, null for the last: ``word, next``."""
    pieces = lines.select(raw_pieces(text).alias("piece")).where(F.size("piece") > 0)
    after = pieces.select("piece", F.slice("piece", 2, F.size("piece")).alias("after"))
    pairs = after.select(F.inline(F.arrays_zip("piece", "after")))
    return pairs.select(normalize_piece("piece").alias("word"), normalize_piece("after").alias("next"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Word counts rendered as ``word,cnt`` and ``(word,cnt)`` text."""
    cnt_text = F.col("cnt").cast("string")
    return counts.select(
        "word",
        "cnt",
        F.concat(F.col("word"), F.lit(","), cnt_text).alias("csv_text"),
        F.concat(F.lit("("), F.col("word"), F.lit(","), cnt_text, F.lit(")")).alias("tuple_text"),
    )
