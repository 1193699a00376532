"""Packing: every token once, no gaps, and sequences as full as they can be."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from annalist.llm.packing import fullest, pack_documents, plan_sequences
from annalist.llm.token_cache import ByteLevelIds

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string"


def test_fullest_finds_the_best_sum():
    rng = random.Random(1)
    for _ in range(60):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        best = max(s for k in product(*[range(c + 1) for c in counts.values()])
                   if (s := sum(a * b for a, b in zip(k, counts))) <= 40)
        chosen = fullest(counts, 40)
        assert sum(n * c for n, c in chosen.items()) == best
        assert all(c <= counts[n] for n, c in chosen.items())


def test_plan_places_every_piece_and_fills_sequences():
    rng = random.Random(2)
    counts = defaultdict(int)
    for _ in range(20000):
        counts[min(100, int(rng.expovariate(0.03)) + 1)] += 1
    plan = plan_sequences(dict(counts), 100)
    assert (plan.copies * plan.repeats).groupby(plan.length).sum().to_dict() == dict(counts)
    sequences = (plan.sequence + plan.repeats).max()
    assert sequences <= 1.002 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_pieces_hold_all_tokens_without_gaps(spark):
    tokenizer = Tokenizer.from_file(FILE)
    rng = random.Random(3)
    texts = ["", None, "a  b \n c", " lead", "trail ", "tab\t x", "<|endoftext|> is text", "a <|endoftext|> b", "don't  'll\n\n\nend   x"]
    texts += ["".join(rng.choice(["word", " ", "\n", " é", "'s", "12", "!", "  "]) for _ in range(rng.randint(0, 400)))
              for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, " lead", "clash"), (None, "no id", "clash")]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), FILE, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id]})
        assert [p[0] for p in own] == list(range(len(own)))
        assert len(own) == -(-len(ids) // 64) and all(p[2] == 64 for p in own[1:])
        for _, start, length, crc in own:
            assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
        assert sum(p[2] for p in own) == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_joined_words_get_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(FILE)
    rng = random.Random(4)
    parts = ["word", "é", "'s", "12", "!", "🙂", "\u3000", "\xa0", "\n", "\t", " ", " ", " ", "  "]
    marked = ["a <|endoftext|> b", "a b<|endoftext|>c  d", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)] + marked
    got = list(ByteLevelIds(tokenizer, limit=50, together=7).encode(texts))
    assert got == [np.array(tokenizer.encode(t).ids, "<u4").tobytes() for t in texts]


def test_frequent_words_are_encoded_once():
    """Neither line ends nor a full memory bring words to the tokenizer again."""
    asked, tokenizer = [], Tokenizer.from_file(FILE)

    class Counting(ByteLevelIds):
        def _encode_words(self, words):
            asked.extend(words)
            return super()._encode_words(words)

    encoder = Counting(tokenizer, limit=8)
    for i in range(9):
        text = f"x often here.\nAnd often there.\nAnd new{i} one{i}"
        assert list(encoder.encode([text])) == [np.array(tokenizer.encode(text).ids, "<u4").tobytes()]
    assert all(asked.count(word) == 1 for word in ("often", "here.", "there.", "\nAnd"))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).collect() == []
