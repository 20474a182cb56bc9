"""SentencePiece encoding and decoding by the tokenizers library.

The model file is parsed here and rebuilt as a tokenizer: its character map
and white-space rules as a normaliser, the marker that stands for a space,
the pieces with their scores (unigram models) or the merges that the scores
imply (pair-merging models), and byte fallback for everything else.
``check_parity`` compares a rebuilt tokenizer with the SentencePiece library.
"""

import functools
import os
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from taste_engine.llm.workers import releasing

MARKER = "▁"
UNIGRAM, PAIR_MERGING = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BATCH_TEXTS = 256
KNOWN_WORDS = 1 << 19


@dataclass
class Model:
    """What a SentencePiece model file says: pieces as (text, score, kind) and settings."""

    pieces: list = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True
    mark_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Fields of one protobuf message as (number, value)."""
    at = 0

    def varint() -> int:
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
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


def parse_model(data: bytes) -> Model:
    """Read the pieces and the settings that matter for encoding from a model file's bytes."""
    model = Model()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece[1].decode("utf-8"), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            normaliser = dict(_fields(value))
            model.character_map = normaliser.get(2, b"")
            model.add_prefix, model.squeeze_spaces, model.mark_spaces = (bool(normaliser.get(n, 1)) for n in (3, 4, 5))
    if model.kind not in (UNIGRAM, PAIR_MERGING):
        raise ValueError(f"models of kind {model.kind} aren't supported")
    return model


def _merges(pieces: list) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, in the order in which encoding joins them."""
    scores = {text: score for text, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    ranks = {text: number for number, (text, _, _) in enumerate(pieces)}
    pairs = [(text[:cut], text[cut:]) for text in scores for cut in range(1, len(text)) if text[:cut] in scores and text[cut:] in scores]
    return sorted(pairs, key=lambda pair: (-scores["".join(pair)], ranks["".join(pair)], ranks[pair[0]], ranks[pair[1]]))


def build_tokenizer(model: Model) -> Tokenizer:
    """The same encoder and decoder in the tokenizers library."""
    unknown = next(number for number, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        core = models.BPE(
            {text: number for number, (text, _, _) in enumerate(model.pieces)}, _merges(model.pieces),
            unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    space = MARKER if model.mark_spaces else " "
    if model.add_prefix:
        steps.append(normalizers.Prepend(space))
    steps.append(normalizers.Replace(" ", space))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(space in text.lstrip(space) for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)):
        # No piece runs on across a space, so each word can be encoded, and remembered, alone.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{space}*[^{space}]+|{space}+"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if model.add_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(space, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


@functools.cache
def _library(model_bytes: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def check_parity(tokenizer: Tokenizer, model_bytes: bytes, texts: list[str]) -> list[bool]:
    """Whether the SentencePiece library gives the same ids, for each text."""
    expected = _library(model_bytes).encode(texts, num_threads=1)
    return [own.ids == ids for own, ids in zip(tokenizer.encode_batch_fast(texts, add_special_tokens=False), expected, strict=True)]


@functools.cache
def _tokenizer(model_bytes: bytes, threads: int) -> Tokenizer:
    """One tokenizer for all tasks of a Python worker; the library reads its thread count once."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    return build_tokenizer(parse_model(model_bytes))


class CheckedEncoder:
    """Encodes texts, all of them compared with the SentencePiece library.

    Where a text's tokens are those of its words one after the other, each word
    is encoded and compared once and then remembered.  Other texts, such as
    those with runs of spaces, are encoded and compared whole.
    """

    def __init__(self, tokenizer: Tokenizer, model_bytes: bytes):
        self.tokenizer, self.model_bytes = tokenizer, model_bytes
        model = parse_model(model_bytes)
        plain = model.add_prefix and not model.squeeze_spaces and not model.character_map
        self.by_word = plain and model.kind == PAIR_MERGING and model.byte_fallback and tokenizer.pre_tokenizer is not None
        self.known = {}

    def _compared(self, texts: set[str]) -> Iterator[tuple[str, list[int]]]:
        texts = list(texts)
        ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if ids != _library(self.model_bytes).encode(texts, num_threads=1):
            raise ValueError("the rebuilt tokenizer and the SentencePiece library disagree")
        return zip(texts, ids, strict=True)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; a result unlike the library's is an error."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new, whole = set(), set()
        for text in texts:
            words = set(text.split(" "))
            if self.by_word and "" not in words and MARKER not in text:
                new |= words.difference(self.known)
            else:
                whole.add(text)
        self.known.update((word, array("i", ids).tobytes()) for word, ids in self._compared(new))
        results = dict(self._compared(whole))
        return [results[text] if text in whole else array("i", b"".join(map(self.known.__getitem__, text.split(" ")))).tolist() for text in texts]


@functools.cache
def _encoder(model_bytes: bytes, threads: int) -> CheckedEncoder:
    """One encoder for all tasks of a Python worker."""
    return CheckedEncoder(_tokenizer(model_bytes, threads), model_bytes)


def encode(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into doc_id and token_ids, and decode them again.

    ``decoded`` says whether decoding gives back the very text.  Null texts
    have null token_ids and null ``decoded``; empty texts have no tokens; other
    columns are ignored and repeated rows are encoded alike.  The model file is
    read on the driver.  All texts are compared with the SentencePiece library, and
    a different result is an error.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = StructType([docs.schema["doc_id"]]).add("token_ids", ArrayType(IntegerType())).add("decoded", BooleanType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, threads)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                texts = batch.column("text").to_pylist()
                filled = [text for text in texts if text is not None]
                ids = encoder.encode(filled)
                same = [text == back for text, back in zip(filled, decode_batch(encoder.tokenizer, ids), strict=True)]
                rows = iter(zip(ids, same, strict=True))
                results = [(None, None) if text is None else next(rows) for text in texts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id"),
                        "token_ids": pa.array([row[0] for row in results], pa.list_(pa.int32())),
                        "decoded": pa.array([row[1] for row in results], pa.bool_()),
                    }
                )
        # Spark keeps the worker, also for steps that need the memory for something else.
        encoder.known = {}

    return docs.select("doc_id", "text").mapInArrow(releasing(run), schema)


def decode_batch(tokenizer: Tokenizer, ids: list[list[int]]) -> list[str]:
    return tokenizer.decode_batch(ids, skip_special_tokens=False)


def decode(encoded: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Turn doc_id and token_ids back into doc_id and text; null token_ids give a null text."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(StringType())
    def text_of(ids: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(shared.value, threads)
        filled = ids.notna()
        texts = pd.Series([None] * len(ids), dtype=object)
        texts[filled.to_numpy()] = decode_batch(tokenizer, [row.tolist() for row in ids[filled]])
        return texts

    return encoded.select("doc_id", text_of("token_ids").alias("text"))
