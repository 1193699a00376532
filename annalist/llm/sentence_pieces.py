"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and settings are read directly, and
the normaliser, the word marker, the merges or unigram scores and the byte fallback are
rebuilt from them.  Every distinct word is also encoded by the SentencePiece library itself,
and a difference stops the job.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalist.llm.token_cache import WordIds, cut_ids

MARK = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, BYTE = 2, 6
#: Words that are encoded as one text.
TOGETHER = 5_000


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(wire) or varint()
        yield number, data[at:at + size]
        at += size


def parse_model(data: bytes) -> PieceModel:
    """Read a SentencePiece model file."""
    model = PieceModel()
    for number, value in message_fields(data):
        if number == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: 1} | dict(message_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trainer = dict(message_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(message_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.trim_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def build_tokenizer(model: PieceModel):
    """A tokenizer of the tokenizers library for text that :func:`prepare` has normalised."""
    from tokenizers import Tokenizer, models

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((p for p, _, kind in model.pieces if kind == UNKNOWN), None)
    if model.kind == UNIGRAM:
        return Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], ids.get(unknown), model.byte_fallback))
    if model.kind != BPE:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    # The pair that makes the piece with the highest score is merged first.
    made = sorted((-score, ids[piece], piece) for piece, score, kind in model.pieces if kind == 1 and len(piece) > 1)
    merges = [(piece[:i], piece[i:]) for _, _, piece in made for i in range(1, len(piece))
              if piece[:i] in ids and piece[i:] in ids]
    return Tokenizer(models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback))


def prepare(model: PieceModel):
    """A function that normalises a whole text, up to the marking of spaces."""
    from tokenizers import normalizers

    charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
    prefix = " " if model.dummy_prefix else ""

    def normal(text: str) -> str:
        text = charsmap.normalize_str(text) if charsmap else text
        text = re.sub(" +", " ", text).strip(" ") if model.trim_spaces else text
        # A mark in the text itself is the same to the vocabulary as a space.
        return prefix + text.replace(MARK, " ") if text else ""

    return normal


class PieceCodec:
    """Encodes and decodes with a SentencePiece model file, given as bytes."""

    def __init__(self, data: bytes):
        import sentencepiece

        self._model = parse_model(data)
        if any(MARK in p.lstrip(MARK) for p, _, _ in self._model.pieces):
            raise ValueError("the vocabulary has pieces across words")
        self._tokenizer = build_tokenizer(self._model)
        self._original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._normal = prepare(self._model)
        # A unigram lattice would take these spellings in a text for the pieces they name.
        self._names = re.compile("|".join(re.escape(p) for p, _, kind in self._model.pieces if kind != 1) or "(?!)")
        self._ids = WordIds(self._checked)
        self._bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else b" \xe2\x81\x87 " if kind == UNKNOWN
                       else b"" if kind == 3 else p.replace(MARK, " ").encode() for p, _, kind in self._model.pieces]
        self._widths = np.array([len(piece) for piece in self._bytes])

    def _checked(self, words: list[str]) -> list[bytes]:
        """Ids of words, after comparing them with the original library.

        Words that begin with a space and end with something else are joined to longer texts:
        merges never cross from one into the next, and the bytes of the pieces tell them apart.
        """
        found = {}
        if self._model.kind == BPE and self._model.byte_fallback:
            joined = [word for word in words if word[:1] == " " != word[-1]]
            for part in (joined[i:i + TOGETHER] for i in range(0, len(joined), TOGETHER)):
                found.update(zip(part, self._checked_together(part)))
        single = [word for word in words if word not in found]
        found.update(zip(single, self._checked_apart(single)))
        return [found[word] for word in words]

    def _checked_together(self, words: list[str]) -> Iterable[bytes]:
        text, cut = "".join(words), 1 if self._model.dummy_prefix else 0
        ids = np.asarray(self._tokenizer.encode_batch_fast([text.replace(" ", MARK)], add_special_tokens=False)[0].ids, "<u4")
        if not np.array_equal(ids, self._original.encode(text[cut:])):
            # Names the word that differs.
            return self._checked_apart(words)
        word_ends, piece_ends = np.cumsum([len(word.encode()) for word in words]), np.cumsum(self._widths[ids])
        last = np.searchsorted(piece_ends, word_ends)
        if not np.array_equal(piece_ends[np.minimum(last, len(ids) - 1)], word_ends):
            return self._checked_apart(words)
        return cut_ids(ids, last + 1)

    def _checked_apart(self, words: list[str]) -> list[bytes]:
        batch = self._tokenizer.encode_batch_fast([w.replace(" ", MARK) for w in words], add_special_tokens=False)
        found = [e.ids for e in batch]
        cut = 1 if self._model.dummy_prefix else 0
        for i, (word, ids) in enumerate(zip(words, found)):
            if self._model.kind == UNIGRAM and self._names.search(word):
                found[i] = self._original.encode(word[cut:])
            elif word[cut:] and (expected := self._original.encode(word[cut:])) != ids:
                raise ValueError(f"{word!r} is {ids}, but {expected} in SentencePiece")
        return [np.asarray(ids, "<u4").tobytes() for ids in found]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4").astype(np.int32) for ids in self._ids.encode(map(self._normal, texts))]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self._model.dummy_prefix and text[:1] == " " else text


def _shared_model(df: DataFrame, model_file: str | None):
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id, text``): ``doc_id, n_tokens, ids, exact``.

    ``exact`` tells whether the ids decode to the very same text, which models that trim
    spaces or replace characters don't promise.  NULL and empty texts have no ids.  Repeated
    rows come out alike; an empty table gives an empty result.  ``model_file`` defaults
    to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = _shared_model(docs, model_file)

    def encode(batches):
        # Spark keeps all cores busy already; more threads only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = PieceCodec(model.value)
        for batch in batches:
            for part in (batch.iloc[i:i + 500] for i in range(0, len(batch), 500)):
                texts = list(part["text"])
                ids = codec.encode(texts)
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "n_tokens": [len(i) for i in ids],
                                    "ids": ids, "exact": [codec.decode(i) == t for i, t in zip(ids, texts)]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(encode, "doc_id long, n_tokens long, ids array<int>, exact boolean")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; NULL ids give an empty text."""
    model = _shared_model(encoded, model_file)

    def decode(batches):
        codec = PieceCodec(model.value)
        for batch in batches:
            texts = [codec.decode(np.asarray(i)) for i in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": texts})

    ids = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return ids.mapInPandas(decode, "doc_id long, text string")
