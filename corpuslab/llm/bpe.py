"""Byte-pair encoding and decoding of text columns.

Encoding splits texts into words, encodes each distinct word once per worker
and joins the ids back by position (``word_table``), or takes whole texts,
which is faster where most distinct words are rare. Decoding looks every id
up in the table of vocabulary pieces and joins the pieces. Neither moves text
between executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslab.llm.word_table import in_slices, piece_table, word_table


def encode(text: Column, tokenizer_path: str, by_words: bool = True) -> Column:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers in one binary value.

    Ids equal ``Tokenizer.encode(text, add_special_tokens=False)`` without
    truncation or padding. Null counts as the empty text, which has no ids.
    ``by_words`` changes the way, not the ids.
    """

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_table(tokenizer_path)
        encoded = table.encode if by_words else table.encode_directly
        for texts in batches:
            for part in in_slices(texts):  # results leave the worker slice by slice
                yield pd.Series(encoded(part), dtype=object)

    return run(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of packed ids, special tokens included; bytes that are not UTF-8 become U+FFFD. Null gives ''."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = piece_table(tokenizer_path).__getitem__
        for packed in batches:
            for part in in_slices(packed):
                yield pd.Series([b"".join(map(piece, memoryview(x).cast("I"))).decode("utf-8", "replace") for x in part],
                                dtype=object)

    return run(F.coalesce(ids, F.lit(b"")))
