"""Language spans of mixed-language text.

Each word gets a score per language from its letter sequences; the word's script first rules
out languages that do not use it. A Viterbi pass over the words, with a penalty for switching,
then labels spans. A text's language is the one that covers most of its words with letters.
Words are cut where the script changes, and text written without spaces into short pieces; each
piece then counts as a word.

The model is trained from labelled texts: letter sequences are counted in Spark over a hash
sample of about ``TEXTS_PER_LANGUAGE`` texts per language (all, where there are fewer).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import read_table

TEXTS_PER_LANGUAGE = 1500
MAX_SEQUENCES = 60_000
SWITCH_PENALTY = 12.0
CACHED_WORDS = 300_000
UNDETERMINED = "und"

# First code points of script blocks, in order; a letter belongs to the last block before it.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "indic", 0x0E00: "thai", 0x0E80: "lao", 0x0F00: "tibetan", 0x1000: "myanmar",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "other", 0x1780: "khmer", 0x1800: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han",
    0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB1D: "hebrew", 0xFB50: "arabic",
    0xFE00: "other", 0xFF21: "latin", 0xFF5B: "kana", 0x10000: "other", 0x20000: "han",
}
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPTS = list(SCRIPT_STARTS.values())
# A language uses a script if this share of its words is written in it.
MIN_SCRIPT_SHARE = 0.005
_NO_LETTERS = re.compile(r"[\W\d_]+")
# Scripts that put no spaces between words; most letters of a piece in these, and in all others.
UNSPACED = {"han", "kana", "thai", "lao", "tibetan", "myanmar", "khmer"}
SHORT_PIECE, LONG_PIECE = 4, 60


def _piece_pattern() -> re.Pattern:
    """Up to so many letters of one script, with the signs around them; or signs alone."""
    sign = r"(?:[^\w\s]|[\d_\u2070-\u2fff\u3001-\u303f])"
    blocks: dict[str, str] = {}
    for start, end, script in zip(_STARTS, [*_STARTS[1:], 0x110000], _SCRIPTS):
        blocks[script] = blocks.get(script, "") + f"\\U{start:08x}-\\U{end - 1:08x}"
    runs = [rf"(?:(?=\w)[{block}]{sign}*+){{1,{SHORT_PIECE if script in UNSPACED else LONG_PIECE}}}+" for script, block in blocks.items()]
    return re.compile(rf"{sign}*+(?:{'|'.join(runs)})|{sign}++")


_PIECE = _piece_pattern()
_OTHER_SCRIPT = re.compile("[\u0370-\u1dff\u1f00-\u1fff\u3040-\U0010ffff]")


def text_pieces(text: str) -> list[str]:
    """The words of a text, cut where the script changes and where a run of letters is long."""
    words = text.split()
    if _OTHER_SCRIPT.search(text) or max(map(len, words), default=0) > LONG_PIECE:
        return _PIECE.findall(text)
    return words


def word_features(word: str) -> tuple[str, list[str]]:
    """Script and letter sequences of a word; '' and none without letters.

    Sequences have up to three letters, with word ends marked. Pieces of unspaced text end anywhere
    and a letter says more there: they give their letters and pairs of letters.
    """
    letters = _NO_LETTERS.sub("", word).lower()
    if letters and not letters.isalpha():  # superscripts, fractions and the like, or vowel signs that belong to letters
        letters = letters if any(map(str.isalpha, letters)) else ""
    if not letters:
        return "", []
    script = _SCRIPTS[int(np.searchsorted(_STARTS, ord(letters[0]), "right")) - 1] if letters[0] > "ɏ" else "latin"
    if script in UNSPACED:
        return script, [*letters, *map("".join, zip(letters, letters[1:]))]
    marked = f"^{letters}$"
    return script, [marked[i : i + 3] for i in range(len(marked) - 2)]


@dataclass
class LanguageModel:
    """Log probabilities of letter sequences per language; row 0 is for unseen ones."""

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Model of the labelled rows of ``docs`` (``doc_id, text, lang``); without any, it knows no language."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((1, 0)), {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, words = Counter(), Counter()
                for text in texts:
                    words.update(text_pieces(text))
                for word, n in words.items():
                    script, sequences = word_features(word)
                    if script:
                        found[f"script {script}"] += n
                    for s in sequences:
                        found[s] += n
                yield pd.DataFrame({"lang": lang, "feature": list(found), "n": list(found.values())})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, feature string, n long")
    per_feature = counts.groupBy("feature").agg(
        F.sum("n").alias("total"), *[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"c{i}") for i, lang in enumerate(sizes)]
    )
    # The most frequent features only, so the model's size has a bound.
    top = per_feature.orderBy(F.desc("total"), "feature").limit(MAX_SEQUENCES).toPandas()
    values = top.filter(regex=r"^c\d+$").to_numpy(float)
    is_script = top["feature"].str.startswith("script ").to_numpy(bool)
    grams = np.vstack([np.zeros(len(sizes)), values[~is_script]]) + 0.5
    scripts = values[is_script] / np.maximum(values[is_script].sum(axis=0), 1)
    return LanguageModel(
        list(sizes),
        {g: i for i, g in enumerate(top["feature"][~is_script], 1)},
        np.log(grams / grams.sum(axis=0)),
        {s.removeprefix("script "): share >= MIN_SCRIPT_SHARE for s, share in zip(top["feature"][is_script], scripts)},
    )


class WordScores:
    """Scores of the words met so far, one row per word."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.start()

    def start(self) -> None:
        self.index: dict[str, int] = {}
        self.blocks: list[np.ndarray] = []
        self.lettered: list[bool] = []

    def add(self, words: list[str]) -> np.ndarray:
        """Row numbers of ``words``, after scoring the new ones."""
        m, new = self.model, [w for w in dict.fromkeys(words) if w not in self.index]
        if new:
            rows, ends, masks = [], [], np.zeros((len(new), len(m.languages)))
            for i, word in enumerate(new):
                script, sequences = word_features(word)
                rows.extend([m.rows.get(s, 0) for s in sequences])
                ends.append(len(rows))
                self.lettered.append(bool(sequences))
                users = m.scripts.get(script)
                if users is not None and users.any():
                    masks[i, ~users] = -1e6
            sums = np.vstack([np.zeros(len(m.languages)), np.cumsum(m.scores[rows], axis=0)]) if rows else np.zeros((1, len(m.languages)))
            ends = np.array([0, *ends])
            self.blocks.append(sums[ends[1:]] - sums[ends[:-1]] + masks)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        return np.fromiter(map(self.index.__getitem__, words), np.int32, len(words))

    def table(self) -> np.ndarray:
        self.blocks = [np.concatenate(self.blocks)] if self.blocks else [np.zeros((0, len(self.model.languages)))]
        return self.blocks[0]


def label_words(codes: list[np.ndarray], scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """Best language per word of each text, for texts given as rows of ``scores``.

    All texts advance together, longest first, so one step serves every text still running.
    """
    order = np.argsort([-len(c) for c in codes], kind="stable")
    lengths = np.array([len(codes[i]) for i in order])
    flat = np.concatenate([codes[i] for i in order]) if len(codes) else np.zeros(0, np.int32)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), "left")
    best = np.zeros((len(codes), scores.shape[1]))
    tops, switched = [], []
    for t in range(longest):
        n = running[t]
        b = best[:n]
        top = b.argmax(axis=1)
        jump = b[np.arange(n), top][:, None] - penalty
        switched.append(b < jump)
        tops.append(top.astype(np.int8 if scores.shape[1] < 128 else np.int32))
        np.maximum(b, jump, out=b)
        b += scores[flat[starts[:n] + t]]
    labels = np.zeros(len(flat), np.int32)
    now = best.argmax(axis=1) if scores.shape[1] else np.zeros(len(codes), np.int64)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        here = now[:n]
        labels[starts[:n] + t] = here
        now[:n] = np.where(switched[t][np.arange(n), here], tops[t], here)
    out: list[np.ndarray] = [labels[:0]] * len(codes)
    for i, start, length in zip(order, starts, lengths):
        out[i] = labels[start : start + length]
    return out


def _spans(text: str, labels: np.ndarray, languages: list[str]) -> list[dict]:
    """Code-point ranges of runs of words with one label."""
    if not len(labels):
        return []
    edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    if len(edges) == 2:
        return [{"begin": len(text) - len(text.lstrip()), "end": len(text.rstrip()), "lang": languages[labels[0]]}]
    words, at = [], 0
    for piece in text_pieces(text):
        begin = text.index(piece, at)
        at = begin + len(piece)
        words.append((begin, at))
    return [{"begin": words[a][0], "end": words[b - 1][1], "lang": languages[labels[a]]} for a, b in zip(edges, edges[1:])]


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred, score, lang_spans`` to ``docs``.

    ``score`` is the share of words with letters that carry the predicted language. Texts that
    are null or have no letter are undetermined (``und``), with score 0 and no spans.
    """
    docs = docs.drop("lang_pred", "score", "lang_spans").withColumn("_text", F.col(text))
    kept = [c for c in docs.columns if c not in (text, "_text")]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "lang_pred string, score double, lang_spans array<struct<begin:int,end:int,lang:string>>"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordScores(model)
        for batch in batches:
            if len(words.index) > CACHED_WORDS:
                words.start()
            texts = batch["_text"].fillna("").tolist()
            codes = [words.add(text_pieces(t)) for t in texts]
            table, lettered = words.table(), np.array(words.lettered, bool)
            found = []
            for t, code, labels in zip(texts, codes, label_words(codes, table)):
                votes = np.bincount(labels[lettered[code]], minlength=1) if len(code) else np.zeros(1)
                if not votes.sum() or not model.languages:
                    found.append((UNDETERMINED, 0.0, []))
                else:
                    found.append((model.languages[votes.argmax()], votes.max() / votes.sum(), _spans(t, labels, model.languages)))
            out = batch[kept].copy()
            out["lang_pred"], out["score"], out["lang_spans"] = ([f[i] for f in found] for i in range(3))
            yield out

    return docs.select(*kept, "_text").mapInPandas(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that has not seen a quarter of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")
