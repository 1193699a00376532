"""Token ids of whole texts from a tokenizer that only ever sees each word once."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordIds:
    """Encodes texts as little-endian unsigned 32-bit ids, word by word.

    For vocabularies that mark the start of a word and may have tokens for wider gaps: texts
    are cut before the spaces that no token can lie across.  ``encode`` maps a list of such
    pieces to their ids; results are remembered, up to ``limit`` distinct pieces at a time.
    """

    CUT = re.compile("(?<=[^ ])(?= )")

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 300_000):
        self._encode, self._limit = encode, limit
        self._known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if "  " in text:
            return self.CUT.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) > self._limit:
            self._known.clear()
        new = list(pieces.difference(self._known))
        self._known.update(zip(new, self._encode(new)))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for block in text_blocks(texts):
            cut = [self._pieces(text) for text in block]
            self._learn(set().union(*cut))
            for pieces in cut:
                yield b"".join(map(self._known.__getitem__, pieces))


def cut_ids(ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The bytes of unsigned 32-bit ``ids``, cut after each of ``ends`` ids."""
    data, start = ids.tobytes(), 0
    for end in (4 * ends).tolist():
        yield data[start:end]
        start = end


class ByteLevelIds:
    """Encodes texts as :class:`WordIds` does, with a byte-level ``tokenizer``.

    No token of such a vocabulary lies across the start of a space, or line end, and a word.
    Words are cut there, and known without the space but with the line end before them.  New
    ones are joined to one text for the tokenizer, and the bytes that its tokens stand for tell
    where each word ends.  Only the start of a text, up to its first space, is encoded every
    time, and so are whole texts that contain a token added to the vocabulary.

    Up to ``limit`` words are remembered; those of over ``LONGEST`` characters only until the
    next ones are asked for.
    """

    WIDE, WIDE_LINE = re.compile(r" (?:\s|$)"), re.compile(r"\n(?:\s|$|(?<=\s\n))")
    CUT, LONGEST = re.compile(r"(?= \S)|(?<=\S)(?=\n\S)"), 40

    def __init__(self, tokenizer, limit: int = 1_000_000, together: int = 200):
        self._tokenizer, self._limit, self._together = tokenizer, limit, together
        self._known: dict[str, bytes] = {}
        self._long: list[str] = []
        self._added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, at in vocabulary.items():
            self._widths[at] = len(token)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.asarray(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        spaced = [word if word[0] == "\n" else " " + word for word in words]
        ids, = self._ids(["".join(spaced)])
        word_ends = np.cumsum([len(word.encode()) for word in spaced])
        token_ends = np.cumsum(self._widths[ids])
        last = np.searchsorted(token_ends, word_ends)
        if not np.array_equal(token_ends[np.minimum(last, len(ids) - 1)], word_ends):
            raise ValueError("the tokenizer is not a byte-level one that keeps words apart")
        yield from cut_ids(ids, last + 1)

    def each(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each of ``words`` after a space, none of which is remembered."""
        for i in range(0, len(words), self._together):
            yield from self._encode_words(words[i:i + self._together])

    def of_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of every one of the distinct ``words`` after a space, and maybe those of others.

        The words must not be empty nor begin with white space other than a line end.
        """
        for word in self._long:
            self._known.pop(word, None)
        new = [word for word in words if word not in self._known]
        if len(self._known) + len(new) > self._limit:
            # Words that come again are likely to be frequent ones.
            self._known = {word: self._known[word] for word in words if word in self._known}
        self._long = [word for word in new if len(word) > self.LONGEST]
        self._known.update(zip(new, self.each(new)))
        return self._known

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        for block in text_blocks(texts, 8_000_000):
            heads, plain, pieces, wide = [], [], [], []
            for text in block:
                tail, cut = None, []
                if any(token in text for token in self._added):
                    head = text
                elif self.WIDE.search(text) or self.WIDE_LINE.search(text):
                    head, *cut = self.CUT.split(text)
                else:
                    head, space, rest = text.partition(" ")
                    tail = rest if space else None
                heads.append(head)
                plain.append(tail)
                pieces.append(len(cut))
                wide.extend(piece.removeprefix(" ") for piece in cut)
            # Texts without wide gaps are cut at every space and line end; the pieces of the others follow.
            lines = pc.replace_substring(pa.array(plain, pa.large_string()), "\n", " \n")
            split = pc.split_pattern(lines, " ")
            words, numbers = numbered(pa.concat_arrays([split.flatten(), pa.array(wide, pa.large_string())]))
            sizes = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
            known = self.of_words(words)
            data, ends = gathered_ids([known[word] for word in words], numbers)
            ends = np.append(0, 4 * ends)
            plain_ends, wide_ends = np.cumsum(sizes), sizes.sum() + np.cumsum(pieces)
            spans = [ends[e] for e in (plain_ends - sizes, plain_ends, wide_ends - pieces, wide_ends)]
            for head, a, b, c, d in zip(self._ids(heads), *map(np.ndarray.tolist, spans)):
                yield head.tobytes() + data[a:b] + data[c:d]


def numbered(words: pa.Array) -> tuple[list, np.ndarray]:
    """The distinct ``words``, and for every word its place among them."""
    found = words.dictionary_encode()
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()


def gathered_ids(ids: list[bytes], numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The 32-bit ids of the words with these ``numbers``, one after the other, and where each word's end."""
    each = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    sizes = each[numbers]
    ends = np.cumsum(sizes)
    places = np.repeat((np.cumsum(each) - each)[numbers] - (ends - sizes), sizes)
    places += np.arange(len(places))
    return np.frombuffer(b"".join(ids), "<u4")[places].tobytes(), ends


@functools.lru_cache(maxsize=2)
def byte_level_ids(model: str, added_tokens: bool = True) -> ByteLevelIds:
    """An encoder for a tokenizer file's content, which a Python worker keeps for its later tasks.

    Without ``added_tokens``, their names in a text are ordinary text.
    """
    from tokenizers import Tokenizer

    # Spark keeps all cores busy already; more threads only add work.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = not added_tokens
    return ByteLevelIds(tokenizer)


def text_blocks(texts: Iterable[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts, cut after the one that brings a block to ``characters``."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block
