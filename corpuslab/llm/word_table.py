"""Byte-pair encoding through a table of distinct words.

Byte-level tokenizers split a text into words before merging, and a word never
reaches past a space that follows a visible character. Cutting there gives
units that encode alone to the same ids as within the text. Each distinct unit
is encoded once; a text's ids are its units' ids in order.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_AMBIGUOUS = re.compile(r"\s ")
_BOUNDARY = re.compile(r"(?<=\S)(?= )")


def split_units(text: str) -> list[str]:
    """Cuts before every space that follows a visible character; joined, the units are the text."""
    if _AMBIGUOUS.search(text):
        return _BOUNDARY.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def piece_table(tokenizer_path: str) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    byte_of = _byte_of_char()
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece.encode() if i in added else bytes(byte_of[c] for c in piece)
    return pieces


class WordTable:
    """Encodes texts to little-endian unsigned 32-bit ids, each distinct unit once.

    The table is emptied before it takes more than about ``max_bytes``, which
    changes no result. New units are joined and encoded together,
    by a faster encoder of the same merges where the vocabulary numbers its
    pieces in the order of their merges; units with a special token, or that
    could join their neighbours, are encoded alone.
    """

    def __init__(self, tokenizer_path: str, max_bytes: int = 40_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_bytes = max_bytes
        self.size = 0
        self.ids: dict[str, bytes] = {"": b""}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(self.tokenizer.to_str())["model"]
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        self.merger = None
        self.alike = False  # whether both encoders treat the start of a text alike
        if merged == sorted(merged):
            pieces = piece_table(tokenizer_path)
            self.sizes = np.array([len(piece) for piece in pieces])
            self.merger = tiktoken.Encoding("merges", pat_str=WORDS, special_tokens={},
                                            mergeable_ranks={pieces[i]: i for i in model["vocab"].values() if i < len(pieces)
                                                             and self.tokenizer.id_to_token(i) not in self.special})
            self.alike = self.tokenizer.encode("a", add_special_tokens=False).ids == self.merger.encode_ordinary("a")

    def _add(self, units: list[str]) -> None:
        alone = [unit for unit in units if self.merger is None or unit[0] != " " or unit[-1].isspace()
                 or any(token in unit for token in self.special)]
        for unit, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            self.ids[unit] = np.array(found.ids, "<u4").tobytes()
        joined = list(set(units).difference(alone))
        if joined:
            ids = np.array(self.merger.encode_ordinary("".join(joined)), "<u4")
            ends = np.cumsum([len(unit.encode()) for unit in joined])
            ends = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)
            packed = ids.tobytes()
            self.ids.update(zip(joined, (packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))

    @staticmethod
    def _size(units: list[str]) -> int:
        """About what units and their ids take as entries of a dictionary."""
        return 200 * len(units) + 2 * sum(map(len, units))

    def learn(self, split: list[list[str]]) -> None:
        """Puts all units of these texts into the table."""
        new = list(set(chain.from_iterable(split)).difference(self.ids))
        if self.size + self._size(new) > self.max_bytes:
            self.ids, self.size = {"": b""}, 0
            new = list(set(chain.from_iterable(split)).difference(self.ids))
        self.size += self._size(new)
        for i in range(0, len(new), 20_000):
            self._add(new[i:i + 20_000])

    def count(self, units: list[str]) -> int:
        """Number of ids of units that are in the table."""
        return sum(map(len, map(self.ids.__getitem__, units))) // 4

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_units(text) for text in texts]
        self.learn(split)
        return [b"".join(map(self.ids.__getitem__, units)) for units in split]

    def encode_directly(self, texts: list[str]) -> list[bytes]:
        """The same ids without the table, where the faster encoder can take whole texts."""
        return [array("I", self.merger.encode_ordinary(text)).tobytes()
                if self.alike and not any(token in text for token in self.special) else self.encode([text])[0] for text in texts]


def in_slices(texts: Iterable[str] | Iterable[bytes], max_size: int = 1_000_000) -> Iterator[list]:
    """Consecutive slices of ``texts`` of about ``max_size`` characters or bytes, to bound working memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= max_size:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=2)
def word_table(tokenizer_path: str) -> WordTable:
    """The worker process's table for a tokenizer, kept from batch to batch."""
    return WordTable(tokenizer_path)
