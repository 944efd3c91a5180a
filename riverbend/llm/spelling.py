"""Spelling variants: words that differ by one character, grouped below their most common form.

Comparing all pairs of a vocabulary is out of reach, so near words are found through rare bigrams:

1. Every word lists its bigrams from rare to common. Its *prefix* is the first three of them; where
   the third one occurs again, its first six places count. By dynamic programming, two bigrams of
   the prefix that do not overlap and are rarest together become its *pivots*, the earliest if several
   are as rare. A pivot is thus at one of the first four places of its bigram, and one change adds
   at most two places before it.
2. One changed character spoils at most one of two pivots. So of two near words, the one whose
   prefix ends at the rarer bigram keeps a pivot unspoilt within the prefix of the other.
3. Pivots are looked up among prefixes by equality. The change lies on one side of the unspoilt
   pivot: everything on the other side is equal, which fixes the pivot's position, and so is one
   half of the side with the change. All of that is part of the key; what is found is verified.

The result holds one row per word, never a group. Bigrams are counted in a fixed number of hash
classes, so the table that tasks receive has the same size for any alphabet.

All joins are merge joins. Spark guesses sizes from the stored vocabulary, which is compressed and
far smaller than its keys, and would otherwise gather and broadcast them through the driver.

Null words are ignored. Words shorter than ``min_length`` or rarer than ``min_count`` are left out.
Without words there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.session import job_dir

GRAM_CLASSES = 1 << 16
# Places at which the last bigram of a prefix is looked up: four, and two that a change may add.
TIED_PLACES = 6
MIN_LENGTH, MIN_COUNT = 5, 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VOCABULARY = "word string, n long"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``docs`` (``doc_id, text``), A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def bigram_classes(word: str) -> list[int]:
    """The hash class of each bigram of ``word``, in order."""
    return [xxhash.xxh32_intdigest(word[i : i + 2]) % GRAM_CLASSES for i in range(len(word) - 1)]


def choose_pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The cheapest two of ``places`` (ascending) whose bigrams do not overlap, the earliest if several are."""
    free, best, j = (costs[0], places[0]), None, 0  # the cheapest first pivot so far
    for place, cost in zip(places, costs):
        while places[j] <= place - 2:
            free = min(free, (costs[j], places[j]))
            j += 1
        if j and (best is None or free[0] + cost < best[0]):
            best = (free[0] + cost, free[1], place)
    return best[1:]


def prefix_and_pivots(word: str, frequency: np.ndarray) -> tuple[int, list[int], tuple[int, int]]:
    """The rank at which a word's prefix ends, the places of its bigrams in it, and its pivots."""
    grams = bigram_classes(word)
    # Equal bigrams have equal ranks; different ones never do.
    ranks = [int(frequency[g]) * GRAM_CLASSES + g for g in grams]
    end = sorted(ranks)[2]
    tied = [i for i, rank in enumerate(ranks) if rank == end]
    places = sorted([i for i, rank in enumerate(ranks) if rank < end] + tied[:TIED_PLACES])
    return end, places, choose_pivots(places, [int(frequency[grams[i]]) for i in places])


def side_keys(word: str, place: int, length: int, left: bool) -> list[int]:
    """Keys under which ``word`` meets words of ``length`` that are equal to it up to the end of the
    bigram at ``place`` (``left``), or from its start on; one key for each half of the rest."""
    equal, rest = (word[: place + 2], word[place + 2 :]) if left else (word[place:], word[:place])
    half = (length - len(equal) - 1) // 2
    if length < len(equal):
        return []
    halves = (rest[:half], rest[len(rest) - half :]) if half > 0 else ("",)
    return [xxhash.xxh3_64_intdigest(f"{length} {left:d}{i} {equal} {h}") - (1 << 63) for i, h in enumerate(halves)]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b``: each pair of ``vocabulary`` (``word, n``; distinct words of four characters
    or more) that one inserted, deleted or replaced character turns into each other, once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(GRAM_CLASSES, np.int64)
        for batch in batches:
            np.add.at(counts, [g for word in batch["word"] for g in bigram_classes(word)], 1)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": found, "n": counts[found]})

    frequency = np.zeros(GRAM_CLASSES, np.int64)
    for gram, n in vocabulary.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        frequency[gram] = n

    def keys(indexed: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for word, n in zip(batch["word"], batch["n"]):
                    end, places, (first, second) = prefix_and_pivots(word, frequency)
                    if indexed:
                        found = {k for p in places for left in (True, False) for k in side_keys(word, p, len(word), left)}
                    else:
                        # A change is right of the first pivot or left of the second, or both.
                        lengths = range(len(word) - 1, len(word) + 2)
                        found = {k for m in lengths for p, left in ((first, True), (second, False)) for k in side_keys(word, p, m, left)}
                    rows += [(k, word, n, end) for k in found]
                yield pd.DataFrame(rows, columns=["key", "word", "n", "end"])

        return run

    schema = "key long, word string, n long, end long"
    pivots = vocabulary.mapInPandas(keys(indexed=False), schema).alias("p")
    prefixes = vocabulary.mapInPandas(keys(indexed=True), schema).alias("q")
    near = (F.col("p.end") <= F.col("q.end")) & (F.levenshtein("p.word", "q.word", 1) == 1)
    found = pivots.join(prefixes.hint("merge"), (F.col("p.key") == F.col("q.key")) & near)
    one, two = F.struct("p.word", "p.n"), F.struct("q.word", "q.n")
    pairs = found.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("n_a"), F.col("b.word").alias("b"), F.col("b.n").alias("n_b"))


def last_forms(forms: DataFrame, path: str) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``): the end of the chain of forms that starts at ``word``.

    Every step follows the chain twice as far as the one before. Chains end, as a form is always
    more frequent than its word.
    """
    spark, schema, step = forms.sparkSession, "word string, root string", 0
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots.write.parquet(f"{path}/roots-{step}")
        roots, step = spark.read.schema(schema).parquet(f"{path}/roots-{step}"), step + 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further.hint("merge"), "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the vocabulary of ``words`` (one row per occurrence).

    ``n`` counts a word and ``n_near`` its near words. ``form`` is the most frequent of these (ties:
    the first in code-point order) if it is at least ``ratio`` times as frequent as the word, and
    ``root`` the last form reached from there; a word without a form is its own root.
    """
    if min_length < 4:
        raise ValueError("two bigrams that do not overlap need words of four characters")
    spark, path = words.sparkSession, job_dir(words.sparkSession, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    long_enough = words.where(F.length("word") >= min_length)
    vocabulary = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    pairs = stored(near_words(vocabulary), "pairs")
    # Sorting by the negative count puts the most frequent near word first.
    other = lambda word, n: F.struct((-F.col(n)).alias("low"), F.col(word).alias("form"))
    both = pairs.select(F.col("a").alias("word"), other("b", "n_b").alias("other")).union(pairs.select("b", other("a", "n_a")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    joined = vocabulary.join(best.hint("merge"), "word", "left").withColumn("form_n", -F.col("best.low"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    columns = ["word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near")]
    found = stored(joined.select(*columns, F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")), "forms")
    roots = last_forms(found.where("form IS NOT NULL").select("word", "form"), path)
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
