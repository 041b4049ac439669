"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protocol buffer.  It is parsed here, and its parts are
rebuilt: the normaliser, the marker for spaces, the pieces with their scores
(unigram) or the merges that follow from them (BPE), and the fallback to bytes.

No piece reaches from inside a word over the next marker, so a text can be
encoded word by word.  Each batch encodes its distinct words in one
multithreaded call.  Every distinct word is also encoded by the sentencepiece
library.  A word on which the two differ gets sentencepiece's pieces, and its
texts are marked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

MARKER = "\u2581"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 4096
ROWS = 1024


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message; nested messages and floats stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """The parts of a model file that encoding and decoding need."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in fields(data):
            part = dict(fields(value)) if number in (1, 2, 3) else {}
            if number == 1:
                score = float(np.frombuffer(part.get(2, b"\0\0\0\0"), "<f4")[0])
                model.pieces.append((part[1].decode(), score, part.get(3, NORMAL)))
            elif number == 2:
                model.kind, model.byte_fallback = part.get(3, UNIGRAM), bool(part.get(35, 0))
            elif number == 3:
                model.charsmap = part.get(2, b"")
                model.dummy_prefix, model.trim_spaces = bool(part.get(3, 1)), bool(part.get(4, 1))
        return model

    def tokenizer(self) -> Tokenizer:
        """Backend for normalised text, in which markers stand for spaces."""
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback))
        if self.kind != BPE:
            raise ValueError("the model is neither a unigram nor a BPE model")
        usable = {piece: score for piece, score, kind in self.pieces if kind == NORMAL}
        merges = [(-score, len(piece[:cut]), piece[:cut], piece[cut:]) for piece, score in usable.items()
                  for cut in range(1, len(piece)) if piece[:cut] in usable and piece[cut:] in usable]
        return Tokenizer(models.BPE(
            {piece: i for i, (piece, _, _) in enumerate(self.pieces)}, [(a, b) for *_, a, b in sorted(merges)],
            unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback))


class Codec:
    """Encodes and decodes batches of whole texts."""

    def __init__(self, data: bytes) -> None:
        self.model = PieceModel.parse(data)
        self.backend = self.model.tokenizer()
        self.check = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.mapped = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        crosses = any(MARKER in p.lstrip(MARKER) for p, _, kind in self.model.pieces if kind == NORMAL)
        self.words = re.compile(r"(?s).+" if crosses else f"{MARKER}*[^{MARKER}]+|{MARKER}+")
        self.bytes = np.array([bytes([int(p[3:5], 16)]) if kind == BYTE else
                               p.replace(MARKER, " ").encode() if kind == NORMAL else b"" if kind != UNKNOWN else " \u2047 ".encode()
                               for p, _, kind in self.model.pieces], object)
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words: their numbers, their ids in one row, where each one's end, and any mismatches."""
        self.number: dict[str, int] = {}
        self.ids, self.ends, self.differs = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, bool)

    def normalise(self, text: str) -> str:
        if self.mapped:
            text = self.mapped.normalize_str(text)
        text = text.replace(MARKER, " ")
        if self.model.trim_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        return (MARKER if self.model.dummy_prefix and text else "") + text.replace(" ", MARKER)

    def learn(self, words: list[str]) -> None:
        """Encode new words with both libraries and remember them."""
        start = len(MARKER) if self.model.dummy_prefix else 0  # sentencepiece puts it there itself
        right = self.check.encode([w[start:].replace(MARKER, " ") for w in words], num_threads=1)
        if start and MARKER in words:  # a single space can't be told from an empty text there
            right[words.index(MARKER)] = [self.check.piece_to_id(MARKER)]
        own = [code.ids for code in self.backend.encode_batch_fast(words, add_special_tokens=False)]
        differs = np.zeros(len(words), bool)
        if own != right:
            differs[:] = [a != b for a, b in zip(own, right)]
            for i in np.flatnonzero(differs):
                own[i] = right[i]
        self.differs = np.append(self.differs, differs)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(own), np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in own]))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in one row, where each text's end, and whether both libraries agreed on each text."""
        split = [self.words.findall(self.normalise(t)) for t in texts]
        distinct = set().union(*split)
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        new = [w for w in distinct if w not in self.number]
        for start in range(0, len(new), WORDS_AT_ONCE):  # the backend's result for a word takes far more memory than its ids
            self.learn(new[start:start + WORDS_AT_ONCE])
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        sizes = self.ends[at + 1] - self.ends[at]
        done = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.ends[at] - done[:-1], sizes) + np.arange(done[-1])]
        word_ends = np.cumsum([0, *map(len, split)])
        wrong = np.concatenate(([0], np.cumsum(self.differs[at])))[word_ends]
        return ids, done[word_ends][1:], wrong[1:] == wrong[:-1]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(self.bytes[ids].tolist()).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> Codec:
    """One codec for all tasks of a Python worker: a new one for each task would leave memory behind."""
    return Codec(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add pieces (ids), parity and round_trip to every row of (doc_id, text).

    ``round_trip`` says that decoding gives the normalised text again, which is
    the text itself for models that leave characters as they are.  A null text
    counts as empty and has no pieces.  Whole texts are encoded, however long.
    """
    def encode(batches):
        codec = shared_codec(model)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids, ends, agreed = codec.encode(texts)
                plain = [codec.normalise(t).replace(MARKER, " ")[int(codec.model.dummy_prefix):] for t in texts]
                starts = np.concatenate(([0], ends)).astype(np.int32)
                same = [codec.decode(ids[a:b]) == p for a, b, p in zip(starts, starts[1:], plain)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts), pa.array(ids)), pa.array(agreed), pa.array(same)],
                    ["doc_id", "pieces", "parity", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, pieces array<int>, parity boolean, round_trip boolean")


def decode_texts(coded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) of every row of (doc_id, pieces): the normalised text that the pieces stand for.

    Null pieces give a null text, and an empty list an empty one.  A null or an id
    outside the model within a list is an error.
    """
    def decode(batches):
        codec = shared_codec(model)
        for batch in batches:
            pieces = batch.column("pieces").to_pylist()
            texts = [None if ids is None else codec.decode(np.array(ids, np.int32)) for ids in pieces]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return coded.select(F.col("doc_id").cast("long"), F.col("pieces").cast("array<int>")).mapInArrow(decode, "doc_id long, text string")


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every document, with the checks against sentencepiece and against the text."""
    coded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_model(model_path))
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "parity", "round_trip")
