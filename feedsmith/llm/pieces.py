"""SentencePiece models run by the `tokenizers` library, on whole tables of texts.

The model file is read as a protocol buffer: pieces with their scores and types, and
the normalisation settings.  From these the same tokenizer is rebuilt: normaliser,
the space marker, the unigram scores or the merges implied by BPE scores, and bytes
as fallback for unknown characters.  `load_model` compares the result with the
reference library on difficult texts before any table is encoded.
"""

from __future__ import annotations

import os
import re
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, normalizers

from feedsmith.llm.words import text_blocks
from feedsmith.session import ship_package

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)  # piece types of the file format
UNIGRAM, BPE = 1, 2  # model types of the file format
MAX_MODEL_BYTES = 64 << 20  # a model is broadcast to every executor
ENCODE_BYTES = 1 << 20  # text encoded per call
REMEMBERED_BYTES = 100 << 20  # memory for the words whose ids a worker keeps
LONGEST_REMEMBERED = 100  # characters; text without spaces is one word, seldom met again
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

PROBES = [
    "", " ", "  two  spaces ", "Hello world", "line\nbreak\r\n\ttab", "naïve Übergröße ñandú", "日本語テキスト", "emoji 👩‍👩‍👧 ‍",
    "á combining", "1234567890 3.14", "</s><s><unk>", "####$$$%%%", "▁already marked", "ÀÉÎ!!", "x" * 200, "\x00\x01\x7f",
]


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    at = 0
    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 2: None, 5: 4}[kind]
            size = varint() if size is None else size
            yield number, data[at : at + size]
            at += size


class PieceTokenizer:
    """The tokenizer that a SentencePiece model file describes."""

    def __init__(self, model: bytes):
        message = [(number, value) for number, value in _fields(model)]
        pieces, scores, kinds = [], [], []
        for piece in (dict(_fields(value)) for number, value in message if number == 1):
            pieces.append(piece[1].decode())
            scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
            kinds.append(piece.get(3, NORMAL))
        trainer = dict(_fields(dict(message).get(2, b"")))
        rules = dict(_fields(dict(message).get(3, b"")))
        unknown, fallback = kinds.index(UNKNOWN), bool(trainer.get(35, 0))
        if trainer.get(3, UNIGRAM) == BPE:
            ids = {piece: i for i, piece in enumerate(pieces)}
            core = models.BPE(ids, _merges(pieces, scores, kinds), unk_token=pieces[unknown], fuse_unk=True,
                              byte_fallback=fallback)
        elif trainer.get(3, UNIGRAM) == UNIGRAM:
            core = models.Unigram(list(zip(pieces, scores, strict=True)), unknown, fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(core)
        steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
        if rules.get(4, 1):
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.cleaner = normalizers.Sequence(steps) if steps else None
        self.prefix = SPACE if rules.get(3, 1) else ""
        # where no piece continues past a space, words are encoded one by one and remembered
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.spelling = [bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode()
                         for piece, kind in zip(pieces, kinds, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        if self.cleaner:
            texts = [self.cleaner.normalize_str(text) for text in texts]
        marked = [self.prefix + text.replace(" ", SPACE) if text else "" for text in texts]
        parts = [WORD.findall(text) if self.by_word else [text] for text in marked]
        words = set().union(*parts)
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = [word for word in words if word not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, dtype=np.int32).tobytes()
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in parts]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
            else:
                self.known_bytes += sys.getsizeof(word) + sys.getsizeof(self.known[word]) + 100  # 100: its place in the table
        return encoded

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each id sequence; bytes that form no character become replacement characters."""
        texts = (b"".join(map(self.spelling.__getitem__, row.tolist())).decode("utf-8", "replace") for row in ids)
        return [text.removeprefix(" ") if self.prefix else text for text in texts]


def _merges(pieces: list[str], scores: list[float], kinds: list[int]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to another piece, the best-scored piece first."""
    score = {p: s for p, s, k in zip(pieces, scores, kinds, strict=True) if k in (NORMAL, USER_DEFINED)}
    found = [(-s, piece[:i], piece[i:]) for piece, s in score.items() for i in range(1, len(piece))
             if piece[:i] in score and piece[i:] in score]
    found.sort(key=lambda m: m[0])
    return [(left, right) for _, left, right in found]


def load_model(path: str) -> bytes:
    """Read a model file on the driver and check that the rebuilt tokenizer agrees with SentencePiece."""
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"the model file is larger than {MAX_MODEL_BYTES} bytes")
    with open(path, "rb") as file:
        model = file.read()
    wrong = differences(model, PROBES)
    if wrong:
        raise ValueError(f"the rebuilt tokenizer differs from SentencePiece on {wrong}")
    return model


def differences(model: bytes, texts: list[str]) -> list[str]:
    """The texts that the rebuilt tokenizer encodes otherwise than the SentencePiece library."""
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    found = PieceTokenizer(model).encode(texts)
    return [t for t, a, b in zip(texts, expected, found, strict=True) if a != np.frombuffer(b, np.int32).tolist()]


@lru_cache(maxsize=1)
def _tokenizer(model: bytes, threads: int) -> PieceTokenizer:
    """One tokenizer, with the words it remembers, for all tasks of a worker process."""
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    return PieceTokenizer(model)


def encode(docs: DataFrame, model: bytes, text_col: str = "text", threads: int = 2) -> DataFrame:
    """(row, ids, round_trip): each row as a struct, its token ids, and whether they decode to the text.

    Null text has null ids and a null round trip; empty text has no ids.  The struct
    keeps the input's columns apart, whatever their names.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, threads)
        for batch in batches:
            for block in text_blocks(batch.column(1), ENCODE_BYTES):
                column = batch.column(1).slice(block.first, block.size)
                null = column.is_null().to_numpy(zero_copy_only=False)
                texts = column.fill_null("").to_pylist()
                encoded = tokenizer.encode(texts)
                decoded = tokenizer.decode([np.frombuffer(e, np.int32) for e in encoded])
                offsets = np.r_[0, np.cumsum([len(e) // 4 for e in encoded])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.size),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=np.r_[null, False]),
                                              pa.array(np.frombuffer(b"".join(encoded), np.int32))),
                     pa.array([a == b for a, b in zip(texts, decoded, strict=True)], pa.bool_(), mask=null)],
                    ["row", "ids", "round_trip"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, round_trip boolean")


def encode_packed(docs: DataFrame, model: bytes, text_col: str = "text", id_bytes: int = 2,
                  threads: int = 2) -> DataFrame:
    """(tokens): the ids of each text as little-endian integers of `id_bytes`, as flat token files hold them.

    Null and empty texts have no ids.  A model with more pieces than `id_bytes` can number is refused.
    """
    if len(PieceTokenizer(model).spelling) > 256**id_bytes:
        raise ValueError(f"the model has more pieces than {id_bytes} bytes can number")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, threads)
        for batch in batches:
            for block in text_blocks(batch.column(0), ENCODE_BYTES):
                texts = batch.column(0).slice(block.first, block.size).fill_null("").to_pylist()
                packed = [np.frombuffer(ids, np.int32).astype(f"<u{id_bytes}").tobytes() for ids in tokenizer.encode(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["tokens"])

    return docs.select(text_col).mapInArrow(run, "tokens binary")


def decode(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """(row, text): each row as a struct and the text of its token ids; null ids give null text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, 1)
        for batch in batches:
            ids = batch.column(1)
            texts = tokenizer.decode([np.array(i.as_py() or [], dtype=np.int32) for i in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))],
                ["row", "text"])

    rows = encoded.select(F.struct("*").alias("row"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
