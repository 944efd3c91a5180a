"""SentencePiece encoding and decoding on Spark.

An Aho-Corasick automaton over the model's pieces reads a text once. At every position it
reports, longest first, all pieces that end there (the automaton's output links), and each
relaxes the best score of that position; following the best pieces back gives the
segmentation with the largest sum of piece scores. Characters without a piece are written as
byte pieces where the model has them, else as the unknown piece.

No piece continues over the start of a run of spaces, so texts are segmented word by word and
repeated words are looked up; the result is that of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as piece_model

from riverbend.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Below the worst piece by this much, as in the models' own unigram scoring.
UNKNOWN_PENALTY = 10.0
# Words a task remembers before it starts afresh; bounds its memory.
CACHED_WORDS = 400_000

_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6


class PieceCodec:
    """Encoder and decoder for one serialized SentencePiece model."""

    def __init__(self, model: bytes):
        proto = piece_model.ModelProto.FromString(model)
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        normal = [score for _, score, kind in pieces if kind == _NORMAL]
        self.unknown_score = min(normal, default=0.0) - UNKNOWN_PENALTY
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == _UNKNOWN), 0)
        self.byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == _BYTE}
        self.dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.automaton = ahocorasick.Automaton()
        for i, (piece, score, kind) in enumerate(pieces):
            if kind == _USER_DEFINED:  # always preferred to what it could be split into
                score = len(piece.encode()) * max(normal, default=0.0) - 0.1
            if kind in (_NORMAL, _USER_DEFINED):
                self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        matched = [p for p, _, kind in pieces if kind in (_NORMAL, _USER_DEFINED)]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in matched):
            self.units = re.compile(r"(?s).+")  # pieces span words: no text can be cut
        elif any("\n" in p for p in matched):
            self.units = re.compile(r" *[^ ]+| +")
        else:
            self.units = re.compile(r" *[^ \n]+| +|\n")
        self.surface = [
            bytes([int(p[3:5], 16)]) if kind == _BYTE
            else p.replace(SPACE, " ").encode() if kind in (_NORMAL, _USER_DEFINED)
            else " ⁇ ".encode() if kind == _UNKNOWN
            else b""
            for p, _, kind in pieces
        ]
        self.cache: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``, whose spaces are already marked."""
        worst = float("-inf")
        best, start, piece = [0.0] + [worst] * len(text), [0] * (len(text) + 1), [-1] * (len(text) + 1)
        done = 0  # positions up to here have their final score
        single = False

        def close(upto: int) -> None:
            # A character that no single-character piece covers can always be passed as unknown.
            nonlocal done, single
            while done < upto:
                done += 1
                if not single and best[done - 1] + self.unknown_score > best[done]:
                    best[done], start[done], piece[done] = best[done - 1] + self.unknown_score, done - 1, -1
                single = False

        for last, (length, score, i) in self.automaton.iter(text):
            end = last + 1
            if end > done + 1:
                close(end - 1)
            single = single or length == 1
            total = best[end - length] + score
            if total > best[end]:
                best[end], start[end], piece[end] = total, end - length, i
        close(len(text))
        ids, at = [], len(text)
        while at:
            begin = start[at]
            if piece[at] >= 0:
                ids.append(piece[at])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(text[begin:at].encode("utf-8", "replace")))
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            at = begin
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        found, cache = [], self.cache
        for unit in self.units.findall(" " + text if self.dummy_prefix else text):
            ids = cache.get(unit)
            if ids is None:
                if len(cache) >= CACHED_WORDS:
                    cache.clear()
                ids = np.array(self.segment(unit.replace(" ", SPACE)), "<i4").tobytes()
                if len(unit) <= 64:
                    cache[unit] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; ill-formed byte pieces become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """The task's codec for a model, built once per worker process."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", out: str = "piece_ids") -> DataFrame:
    """Add the piece ids of ``text``; an empty list for null and empty texts."""
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            # Few rows at a time, so the ids of long texts do not pile up.
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = [codec.encode(t.as_py() or "") for t in part.column(text)]
                ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, out])

    return docs.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for; null ids give an empty text."""
    encoded = encoded.drop(out)
    schema = T.StructType([*encoded.schema.fields, T.StructField(out, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = [codec.decode(i.values.to_numpy().tolist()) if i.is_valid else "" for i in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, out])

    return encoded.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = read_model()
    coded = decode_ids(encode_texts(docs, model), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("restored"))
