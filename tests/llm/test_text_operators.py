"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, conversations, pages and personal data here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from riverbend.llm import archives, chat, languages, main_text, mixing, personal_data, pieces, quality
from riverbend.llm.tagger import CharTagger
from riverbend.session import job_dir
from tests.conftest import tables_dir

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow".split()


def _texts(seed=1, n=40):
    rng = random.Random(seed)
    made = [" ".join(rng.choice(WORDS[: rng.randint(2, 12)]) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return [None, "", " \n\t ", "a\nb\na\n\nb", "#$ %&\n#$ %&", "x " * 3000, *made]


def test_quality_measurements_equal_a_plain_count(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in quality.rule_ledger(docs).collect():
        text = texts[row.doc_id] or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip()]
        at = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i : i + 5]), []).append(i)
        covered = {k for found in at.values() if len(found) > 1 for i in found for k in range(i, i + 5)}
        want = (len(words), sum(map(len, words)), len(re.findall(quality.SYMBOLS, text)), len(lines), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[m] for m in quality.MEASURES) == want


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (6,)], "failed_rules long")
    got = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality.ablation(ledger, 2).collect()}
    assert got["few_words"] == (3, 2) and got["repeated_windows"] == (2, 0) and got["many_symbols"] == (2, 1)
    got = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality.ablation(ledger, 1).collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}


def test_every_speaker_sees_the_dialogue_as_its_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|> there"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, None, None, "?")]
    rows = chat.render_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(r.speaker for r in rows) == ["ann", "bob"]
    view = {r.speaker: r for r in rows}
    learned = lambda r: [r.text[m.begin : m.end] for m in r.mask]
    assert learned(view["ann"]) == ["Hi < |im_end|> there<|im_end|>", "Bye<|im_end|>"]
    assert learned(view["bob"]) == ["<|im_end|>"]
    assert "<|im_start|>user name=ann\nBye" in view["bob"].text and view["bob"].text.count("<|im_start|>") == 5


def test_long_dialogues_keep_their_system_turns_in_every_part(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 25, "system", "Be brief."), *((1, i, "ann" if i % 2 else "bob", f"t{i:02}") for i in range(1, 41))]
    turns += [(None, i % 3, "system" if i % 9 == 0 else "eve", f"n{i:02}") for i in range(45)] + [(2, 300, "ann", "late"), (2, 0, "system", "Hello.")]
    rows = chat.render_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_part=10).collect()
    said = {(r.conv_id, r.speaker, r.part): re.findall(r"\n(.*)<\|im_end\|>", r.text) for r in rows}
    assert said[2, "ann", 0] == ["Hello.", "late"]
    whole = [t for _, _, _, t in sorted(t for t in turns if t[0] == 1)]
    for part in range(5):
        own = whole[10 * part : 10 * part + 10]
        before = [t for t in whole[: 10 * part] if t.startswith("Be")]
        assert said[1, "ann", part] == said[1, "bob", part] == before + own
    unnamed = [said[None, "eve", part] for part in range(5)]
    assert [len(x) for x in unnamed] == [10, 10, 10, 10, 5] and sorted(sum(unnamed, [])) == [f"n{i:02}" for i in range(45)]


def test_languages_of_held_out_and_odd_texts(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    model = languages.train(docs.where("doc_id % 4 <> 2"))
    found = languages.label_languages(docs.where("doc_id % 4 = 2"), model)
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 * total
    odd = languages.label_languages(spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    numbers = spark.createDataFrame([(1, "² ½"), (2, "① 12")], "doc_id long, text string")
    assert {r.lang_pred for r in languages.label_languages(numbers, model).collect()} == {"und"}
    assert languages.train(docs.limit(0)).languages == []


def test_languages_of_text_without_spaces(spark):
    rng = random.Random(3)
    letters = {"zh": "的一是不了人我在有他这中大来上国", "ja": "のはにをたがでしれさ日本語学生私", "th": "กขคงจชดตนบปมยรลว"}
    make = lambda lang, n: "".join(rng.choice(letters[lang]) for _ in range(n))
    known = [(i, make(lang, 80), lang) for i, lang in enumerate([*letters] * 20)] + [(100 + i, " ".join(rng.choices(WORDS, k=30)), "en") for i in range(20)]
    model = languages.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    zh, ja, th = make("zh", 200), make("ja", 300), make("th", 150)
    texts = [f"Maple{zh}", zh + ja, f"{th}，{ja}", "maple" * 40 + zh]
    found = {r.doc_id: r for r in languages.label_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["zh", "ja", "ja", "zh"]
    assert [(s.begin, s.end, s.lang) for s in found[0].lang_spans] == [(0, 5, "en"), (5, 205, "zh")]
    assert [s.lang for s in found[1].lang_spans] == ["zh", "ja"] and abs(found[1].lang_spans[1].begin - 200) <= 4
    assert [s.lang for s in found[3].lang_spans] == ["en", "zh"]


def test_pieces_hold_every_letter_and_keep_usual_words():
    for text in ["Don't stop, 3 naïve cafés — “yes”!", "", " \n", "x" * 150 + " y", "Привет,мир! Sony是日本の会社です。 ภาษาไทย 😀 ₂ __", "\u3000한국어 text\u2028δ,β"]:
        pieces_ = languages.text_pieces(text)
        assert "".join(pieces_) == "".join(text.split())
        assert languages._PIECE.findall(text) == pieces_
    assert languages.text_pieces("Don't stop, “Привет, мир”") == ["Don't", "stop,", "“Привет,", "мир”"]


def test_viterbi_labels_equal_the_best_of_all_sequences():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, codes = rng.normal(size=(9, 3)), [rng.integers(0, 9, n) for n in (5, 0, 1, 6)]
    for code, labels in zip(codes, languages.label_words(codes, scores, 0.8)):
        value = lambda path: sum(scores[c, p] for c, p in zip(code, path)) - 0.8 * sum(a != b for a, b in zip(path, path[1:]))
        assert np.isclose(value(labels), max(map(value, product(range(3), repeat=len(code)))))


def test_patterns_equal_plain_expressions():
    rng = random.Random(3)
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda t: re.sub(r"\D", "", t)
    holds = {
        "email": lambda t: True, "ip": lambda t: all(int(p) < 256 for p in t.split(".")),
        "card": lambda t: 14 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t)), "phone": lambda t: 10 <= len(digits(t)) <= 15,
    }
    for _ in range(8000):
        text = "".join(rng.choice("a1.2@+ -()0.9@x3") for _ in range(rng.randint(0, 60)))
        want = [(m.start(), i, m.end(), k) for i, k in enumerate(plain) for m in re.finditer(plain[k], text) if holds[k](m[0])]
        assert personal_data.pattern_spans(text) == [(a, b, k) for a, _, b, k in sorted(want)]


def test_tagger_gradient_equals_differences():
    tagger = CharTagger(3, hidden=4)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 130, (3, 7)), rng.integers(0, 3, (3, 7))
    _, grads = tagger._loss(x, y)
    for name, value in tagger.p.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), value.shape)
        before, losses = value[at], []
        for step in (1e-2, -1e-2):
            value[at] = before + step
            losses.append(tagger._loss(x, y)[0])
        value[at] = before
        assert np.isclose((losses[0] - losses[1]) / 2e-2, grads[name][at], rtol=0.02, atol=1e-4), name


def test_tagger_adds_forms_without_a_pattern_and_masks_them(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("text")
    tagger = personal_data.train_tagger(docs)
    x, y = personal_data.labelled_windows([r.text for r in docs.limit(300).collect()], 400, seed=99)
    assert (tagger.decode(x) == y).mean() > 0.98
    texts = [("ring (212) 555-0142 or +1 212 555 0143 today",), ("on 2024-03-01 at 10:30",), (None,), ("",)]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "text string"), tagger, mask=True).collect()
    assert [r.text for r in found] == ["ring [PHONE] or [PHONE] today", "on 2024-03-01 at 10:30", None, ""]
    assert [len(r.pattern_spans) for r in found] == [1, 0, 0, 0]


def test_page_text_without_template_and_other_parts(spark):
    bar = '<div class=x1>Read <i>our</i> paper<p>daily</div>'
    page = lambda i: f'<body><nav>Home</nav>{bar}<div><p>Story {i} &amp; <b>mo</b>re<br>text<p>end {i}</div><script>"</p>"</script><section id="comments">Bad!</section><footer>(c)'
    rows = [(i, f"https://news.example/{i}", page(i)) for i in range(8)]
    rows += [(8, "https://other.example/", page(8)), (9, None, None), (10, "x", ""), (11, "https://news.example/a", f"<nav>x</nav><article><header><h1>T</h1></header><p>One</p>{bar}<p>Two")]
    got = {r.page_id: r.text for r in main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 & more text end 3" and got[11] == "T One Two"
    assert got[8] == "Read our paper daily Story 8 & more text end 8" and got[9] == got[10] == ""


@pytest.mark.parametrize("evenness,max_passes", [(0.98, 4.0), (1.0, 1.5), (0.1, 4.0)])
def test_mixture_meets_its_weights(spark, evenness, max_passes):
    rows = [(i, "big" if i % 10 < 7 else f"s{i % 10}" if i % 10 < 9 else None, "word " * (i % 7 + 1)) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (5000, "empty", None)], "doc_id long, source string, text string")
    plan = mixing.plan_mixture(docs, evenness=evenness, max_passes=max_passes)
    drawn = mixing.draw_mixture(docs, plan).groupBy("source").agg(F.sum(mixing.token_count("text")).alias("n"))
    got, total = {r.source: r.n for r in drawn.collect()}, plan.agg(F.sum("tokens")).first()[0]
    for r in plan.collect():
        assert abs(got[r.source] - r.weight * total) <= 0.01 * total
        assert got[r.source] <= max_passes * r.tokens + 10


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.draw_mixture(docs, mixing.plan_mixture(docs)).count() == 0


def test_pieces_have_the_best_score_and_decode_to_the_text(spark):
    model = pieces.read_model()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = 1  # score segmentations instead of merging pairs
    other, codec = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()), pieces.PieceCodec(model)
    score = lambda ids: sum(proto.pieces[i].score for i in ids)
    for text in filter(None, _texts(5)):
        line = " ".join(text.split())[:300]
        assert score(np.frombuffer(codec.encode(line), "<i4")) >= score(other.encode(line))
    odd = [None, "", " ", "  two  spaces ", "tab\tline\n\nend", "日本語 🙂 é", *_texts(6)]
    docs = spark.createDataFrame([(t, 1) for t in odd], "text string, piece_ids int")
    back = pieces.decode_ids(pieces.encode_texts(docs, model), model).collect()
    assert [r.decoded for r in back] == [t or "" for t in odd]


def test_archives_give_every_payload_back(spark):
    long = ("chunk WARC/1.1\r\n " * 9000).encode()
    payloads = [b"", b"<p>a</p>", long, b"<p>a</p>", "é\r\n\r\nWARC/1.1".encode(), long, None]
    rows = [(i, None if i == 1 else f"http://x.example/ {i}", p) for i, p in enumerate(payloads)]
    path = f"{job_dir(spark, 'archive-test')}/warc"
    archives.write_archives(spark.createDataFrame(rows, "key long, url string, payload binary"), path)
    got = {r.key: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == len(rows) and all(r.intact for r in got.values())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {3: 1, 5: 2, 6: 0}
    assert all(bytes(r.payload) == (payloads[k] or b"") for k, r in got.items() if r.record_type == "response")
    assert all(r.payload_digest == archives.payload_digest(payloads[k] or b"") for k, r in got.items())
