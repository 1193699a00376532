"""SentencePiece models in the tokenizers library, against the SentencePiece library."""

import os
import random
import struct

import pytest
import sentencepiece

from annalist.llm.sentence_pieces import MARK, PieceCodec, decode_pieces, encode_pieces, parse_model

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, ids string"


def random_texts(rng, n):
    parts = ["word", "Tokenizers ", " ", "  ", "\n", "\t", "é", "日本", "🙂", "12", "!!", "'s", "<s>", "<0x41>", MARK, "the ", "\0"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


def unigram_file():
    """A small unigram model with byte fallback, made up for the test."""
    varint = lambda n: bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])
    text = lambda number, data: varint(number * 8 + 2) + varint(len(data)) + data
    number = lambda k, n: varint(k * 8) + varint(n)
    piece = lambda p, score, kind: text(1, text(1, p.encode()) + b"\x15" + struct.pack("<f", score) + number(3, kind))
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *[(f"<0x{i:02X}>", 0, 6) for i in range(256)]]
    pieces += [(p, -1.0 - i / 3, 1) for i, p in enumerate(
        [MARK, "a", "b", "c", "ab", "bc", MARK + "a", "abc", "cab", MARK + "ab", "ca", MARK + "cabb", "é"])]
    return (b"".join(piece(*p) for p in pieces) + text(2, number(3, 1) + number(35, 1))
            + text(3, number(3, 1) + number(4, 0) + number(5, 1)))


@pytest.mark.parametrize("name", ["bpe", "unigram"])
def test_whole_texts_match_the_original(name):
    data = open(FILE, "rb").read() if name == "bpe" else unigram_file()
    codec, original = PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = random.Random(8)
    texts = random_texts(rng, 300) + ["".join(rng.choices("abc é", k=30)) for _ in range(300)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert list(ids) == original.encode(text), text
        assert codec.decode(ids) == original.decode([int(i) for i in ids]), text


def test_new_words_are_compared_together():
    """Comparing each word with the original by itself would take most of the time."""
    codec = PieceCodec(open(FILE, "rb").read())
    original, compared = codec._original, []

    class Counted:
        wrong = False

        def encode(self, text):
            compared.append(text)
            return original.encode(text)[self.wrong:]

    codec._original = counted = Counted()
    words = [f"word{i}é" for i in range(3000)]
    (ids,) = codec.encode([" ".join(words)])
    assert list(ids) == original.encode(" ".join(words))
    assert len(compared) < 10 and all(word in "".join(compared) for word in words)
    counted.wrong = True
    with pytest.raises(ValueError, match="but .* in SentencePiece"):
        codec.encode(["other words"])


def test_model_file_is_read():
    model = parse_model(unigram_file())
    assert (model.kind, model.byte_fallback, model.trim_spaces, len(model.pieces)) == (1, True, False, 272)


def test_round_trip_in_spark(spark):
    rows = [(i, t, "clash") for i, t in enumerate(["", None, " two  spaces ", "líne\nbreak", "x " * 3000])] + [(None, "x", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = encode_pieces(docs, FILE)
    assert all(r.exact and r.n_tokens == len(r.ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_pieces(encoded, FILE).collect()} == {d: t or "" for d, t, _ in rows}
    assert encode_pieces(docs.limit(0), FILE).collect() == []
