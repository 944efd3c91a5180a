"""Personal data in texts: exact patterns plus a trained character tagger.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. The tagger
(:mod:`riverbend.llm.tagger`) adds those written in other ways, such as phone numbers without
a country code. It reads windows of characters that overlap by half. A span of any kind holds
a digit or an at sign, so windows without either are skipped; nothing can be lost there. Where
windows disagree, the spans of a text are reconciled as a whole: of all sets of spans that do
not overlap, the one with the most support is taken. Null texts are empty texts.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.tagger import CharTagger, char_classes
from riverbend.session import read_table

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
# Texts sampled for training, and training windows made from them.
TRAINING_TEXTS = 2000
TRAINING_WINDOWS = 3000

# Possessive forms of the patterns: the same matches, in time linear in the text.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    free = 0  # end of the last match
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > free and not _LOCAL.match(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1)
        if begin < at and domain:
            free = domain.end()
            yield begin, free, "email"
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data as ``(begin, end, kind)``, by begin, then kind; kinds may overlap."""
    if not _ANCHOR.search(text):
        return []
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def plausible(text: str, kind: str) -> bool:
    """Whether a tagged span can be what its tag says."""
    n = len(_digits(text))
    if kind == "email":
        return bool(re.fullmatch(r"\S+ ?@ ?\S+\.\S+", text))
    if kind == "ip":
        return bool(re.fullmatch(r"(?:[0-9]{1,3}[.:]){3}[0-9]{1,3}", text))
    if not re.fullmatch(r"[0-9+(][0-9 ().+/-]*[0-9]", text):
        return False
    return 13 <= n <= 19 if kind == "card" else 7 <= n <= 15 and bool(re.search(r"[ ().+-]", text))


def _windows(text: str) -> list[int]:
    """Begins of the windows that hold a digit or an at sign."""
    cells, m = set(), _ANCHOR.search(text)
    while m:
        cell = m.start() // STRIDE
        cells |= {cell, max(cell - 1, 0)}
        m = _ANCHOR.search(text, (cell + 1) * STRIDE)
    return [c * STRIDE for c in sorted(cells)]


def reconcile(spans: list[tuple[int, int, str, float]]) -> list[Span]:
    """The spans without overlaps that have the largest total support."""
    support: dict[Span, float] = {}
    for begin, end, kind, weight in spans:
        support[begin, end, kind] = support.get((begin, end, kind), 0.0) + weight
    ordered = sorted(support, key=lambda s: (s[1], s))
    ends = [s[1] for s in ordered]
    best: list[tuple[float, int]] = [(0.0, -1)]  # support up to the i-th span, and where it came from
    for i, span in enumerate(ordered):
        before = bisect_right(ends, span[0], 0, i)
        with_it = best[before][0] + support[span]
        best.append((with_it, before) if with_it > best[i][0] else (best[i][0], -1))
    chosen, i = [], len(ordered)
    while i:
        if best[i][1] >= 0:
            chosen.append(ordered[i - 1])
            i = best[i][1]
        else:
            i -= 1
    return chosen[::-1]


def tag_texts(texts: list[str], tagger: CharTagger, batch: int = 512) -> list[list[Span]]:
    """The tagger's plausible spans of every text."""
    where = [(i, begin) for i, text in enumerate(texts) for begin in _windows(text)]
    found: list[list[tuple[int, int, str, float]]] = [[] for _ in texts]
    for at in range(0, len(where), batch):
        part = where[at : at + batch]
        tags = tagger.decode(np.stack([char_classes(texts[i][b : b + WINDOW], WINDOW) for i, b in part]))
        for (i, offset), row in zip(part, tags):
            if not row.any():
                continue
            text, size = texts[i], min(WINDOW, len(texts[i]) - offset)
            edges = [0, *(np.flatnonzero(np.diff(row[:size])) + 1).tolist(), size]
            for a, b in zip(edges, edges[1:]):
                if row[a]:
                    cut = (a == 0 and offset > 0) or (b == WINDOW and offset + b < len(text))
                    if plausible(text[offset + a : offset + b], kind := KINDS[row[a] - 1]):
                        # A span that the window's edge may have cut counts little.
                        found[i].append((offset + a, offset + b, kind, (b - a) * (0.1 if cut else 1.0)))
    return [reconcile(f) for f in found]


def _made_up(kind: str, rng: random.Random) -> str:
    """Invented personal data in forms that people write; ``none`` gives other numbers."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwyz") for _ in range(rng.randint(2, 8)))
    forms = {
        "email": lambda: rng.choice([f"{name()}.{name()}", name() + d(2), f"{name()}_{d(1)}", f"{name()}.{d(2)}"]) + rng.choice(["@", "@", "@", " @ "]) + f"{name()}{rng.choice(['', d(1)])}." + rng.choice(["com", "org", "example.com", "example.net", "de"]),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: rng.choice(["", " ", "-"]).join([rng.choice("3456") + d(3), d(4), d(4), d(4)]),
        "phone": lambda: rng.choice([f"+{rng.randint(1, 99)} ", f"+{rng.randint(1, 99)}-", "", ""]) + rng.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)} {d(3)} {d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"0{d(3)} {d(6)}"]),
        "none": lambda: rng.choice([d(rng.randint(1, 8)), f"{rng.randint(1900, 2100)}", f"20{d(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"{d(1)}.{d(2)}", f"{d(2)}:{d(2)}", f"{d(2)},{d(3)}", f"v{d(1)}.{d(1)}.{d(1)}", f"{d(2)} {d(2)} {d(2)}", f"{d(3)}-{d(2)}", "@", f"@{name()}", d(24)]),
    }
    return forms[kind]()


def labelled_windows(texts: list[str], count: int = TRAINING_WINDOWS, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Training windows with their tags, from ordinary texts.

    Half show the patterns' own finds in place. The others get invented data, or harmless
    numbers, put between their words, so the tagger also learns forms without a pattern.
    """
    rng, x, y = random.Random(seed), [], []
    texts = [t for t in texts if t] or ["-"]

    def add(window: str, spans: list[Span]) -> None:
        tags = np.zeros(WINDOW, np.int64)
        for begin, end, kind in spans:
            tags[max(begin, 0) : max(end, 0)] = KINDS.index(kind) + 1
        x.append(char_classes(window[:WINDOW], WINDOW))
        y.append(tags)

    real = [(t, s) for t in texts for s in pattern_spans(t)]
    for text, (begin, end, _) in rng.sample(real, min(len(real), count // 2)):
        offset = max(0, begin - rng.randint(0, max(1, WINDOW - (end - begin))))
        add(text[offset : offset + WINDOW], [(a - offset, b - offset, k) for a, b, k in pattern_spans(text) if b > offset and a < offset + WINDOW])
    while len(x) < count:
        text = rng.choice(texts)
        at = rng.randrange(len(text))
        at = text.find(" ", at) + 1 or len(text)
        lead = text[max(0, at - rng.randint(0, 80)) : at]
        window, spans = lead if _ANCHOR.search(lead) is None else "", []
        # Often several stand together, as in contact lines.
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            kind, value = (k := rng.choice([*KINDS, "phone", "none", "none", "none"])), _made_up(k, rng)
            if kind != "none" and len(window) < WINDOW:
                spans.append((len(window), min(len(window) + len(value), WINDOW), kind))
            window += value + rng.choice([" ", " ", ". ", ", ", "\n", f" {text[at : at + rng.randint(2, 9)].strip()} "])
        rest = text[at : at + WINDOW]
        add(window + (rest if _ANCHOR.search(rest) is None else ""), spans)
    return np.stack(x), np.stack(y)


def train_tagger(docs: DataFrame, text: str = "text", texts: int = TRAINING_TEXTS, windows: int = TRAINING_WINDOWS) -> CharTagger:
    """A tagger trained on about ``texts`` sampled texts; only pieces with patterns or short extracts are fetched."""
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < 1_000_000 * min(1.0, texts / max(total, 1)))

    def extracts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t in batch["t"].dropna():
                out.append(t[:400])
                out += [t[max(0, a - 100) : b + 100] for a, b, _ in pattern_spans(t)[:3]]
            yield pd.DataFrame({"t": out}, dtype=object)

    sample = chosen.select(F.col(text).alias("t")).mapInPandas(extracts, "t string").orderBy(F.xxhash64("t")).limit(2 * texts)
    x, y = labelled_windows(sorted(r["t"] for r in sample.collect()), windows)
    tagger = CharTagger(len(KINDS) + 1)
    tagger.fit(x, y)
    return tagger




def find_personal_data(docs: DataFrame, tagger: CharTagger, text: str = "text", mask: bool = False) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``, arrays of ``begin, end, kind`` in code points.

    ``spans`` holds the patterns' spans and the tagger's other ones. With ``mask``, each span in
    ``text`` is replaced by its kind in brackets; overlapping spans become one.
    """
    docs = docs.drop("pattern_spans", "spans")
    kind = "array<struct<begin:int,end:int,kind:string>>"
    row = lambda spans: [{"begin": a, "end": b, "kind": k} for a, b, k in spans]

    def run(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        exact = [pattern_spans(t) for t in texts]
        every = []
        for known, tagged in zip(exact, tag_texts(texts, tagger)):
            new = [s for s in tagged if not any(s[0] < e and b < s[1] for b, e, _ in known)]
            every.append(sorted([*known, *new], key=lambda s: (s[0], KINDS.index(s[2]))))
        masked = [masked_text(t, s) if mask and s else None for t, s in zip(texts, every)]
        return pd.DataFrame({"pattern_spans": [row(s) for s in exact], "spans": [row(s) for s in every], "masked": masked})

    find = F.pandas_udf(run, f"pattern_spans {kind}, spans {kind}, masked string")
    found = docs.withColumn("_found", find(F.col(text)))
    if mask:
        found = found.withColumn(text, F.coalesce("_found.masked", text))
    return found.withColumns({"pattern_spans": F.col("_found.pattern_spans"), "spans": F.col("_found.spans")}).drop("_found")


def masked_text(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets."""
    parts, at = [], 0
    for begin, end, kind in spans:
        if begin >= at:
            parts += [text[at:begin], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' finds, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(line("pattern_spans"), 256).alias("base_sha256"), line("spans").alias("spans"))
