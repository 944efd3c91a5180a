"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a later policy (a named set of rules) is a bit mask over stored rows, and the
effect of dropping a rule from a policy is a count over those bits: no text is read again.
All of it is DataFrame expressions.

Null texts count as texts without words. Columns of the input that share a name with a
ledger column are replaced by it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import read_table

# White space that separates words: space and the controls from tab to carriage return.
GAP_CHARS = " \t\n\x0b\x0c\r"
GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Rules in bit order: bit i of ``failed_rules`` is set when the i-th condition holds. Rules
# are only ever appended, so stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 12 * n_words)",
}

# Policies by version: the rules that reject a document. The first two rules are in every one.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"),
}
CURRENT_POLICY = 2


def policy_mask(version: int) -> int:
    """The failure bits that reject a document under one policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _repeated_windows(hashes: Column) -> tuple[Column, Column, Column]:
    """From word hashes: the hash of every five-word window, these with their positions in
    sorted order, and (from column ``_pairs``) where windows that occur twice or more begin."""
    last = F.size(hashes) - WINDOW
    window_hash = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window_hash))
    # Sorted (hash, position) pairs put equal windows side by side.
    pairs = F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(window_hash(i).alias("h"), i.alias("i"))))
    twice = lambda s: F.filter(
        s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
    )
    starts = F.sort_array(F.transform(twice(F.col("_pairs")), lambda x: x["i"]))
    return windows, pairs, starts


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ledger's measurements of ``text`` (see :data:`MEASURES`), all long and never null."""
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(body, F.lit(GAP_CHARS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAPS))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(GAP_CHARS)) != "")
    docs = docs.drop(*MEASURES)
    staged = docs.withColumn("_words", words).withColumn("_lines", lines)
    staged = staged.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows, pairs, starts = _repeated_windows(F.col("_hashes"))
    staged = staged.withColumn("_windows", windows)
    # Only texts with a repeated window pay for sorting their windows.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    staged = staged.withColumn("_pairs", F.when(repeats, pairs)).withColumn("_starts", starts)
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"],
    )
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    # As output of a generator, the measurements are computed once: a filter on them is not
    # rewritten into a filter on the text, which would repeat every step above.
    measured = F.struct(*[v.cast("long").alias(k) for k, v in values.items()])
    return staged.select(*[F.col(f"`{c}`") for c in docs.columns], F.inline_outer(F.array(measured)))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failed_rules``, one bit per failed rule of :data:`RULES`."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failed_rules", reduce(lambda a, b: a + b, bits).cast("long"))


def passes(version: int = CURRENT_POLICY) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(policy_mask(version)) == 0


def ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those that only it rejects.

    Rows are counted per combination of failure bits first, so the second step sees at most
    two to the number of rules rows, whatever the size of the ledger.
    """
    failed = F.col("failed_rules").bitwiseAND(policy_mask(version))
    combos = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[version]])
    each = combos.select("bits", "n", F.inline(rules))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
    )


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document, with the verdict of the basic and of the current policy."""
    ledger = rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(1)).alias("base_failed"),
        passes().alias("kept"),
        "failed_rules",
    )


def ablation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule of the current policy: documents that fail it, and those rejected by it alone."""
    return ablation(rule_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
