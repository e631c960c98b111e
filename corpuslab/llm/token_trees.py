"""Token counts that follow edits without encoding whole documents again.

Trees can be kept in a table between edits, so that a document is encoded as a
whole only once.

A document is cut into leaves of whole pre-tokens (see ``word_table``). A
binary tree stored as an array keeps the token sum and the character sum of
every subtree: node 1 is the root, node ``i`` has children ``2i`` and
``2i + 1``. An edit encodes the leaves it touches, with the character on either
side of it, and updates the sums on the paths to the root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.word_table import WordTable, split_units, word_table

LEAF_UNITS = 16  # pre-tokens with the space before them


class TokenTree:
    """The sums of one document; ``text`` is kept in leaf-sized pieces."""

    def __init__(self, text: str, table: WordTable, leaf_units: int = LEAF_UNITS):
        self.table = table
        units = split_units(text) if text else []
        n = -(-len(units) // leaf_units)
        self.leaves = [""] * n
        self.width = 1 << max(0, n - 1).bit_length()
        self.tokens = [0] * (2 * self.width)
        self.chars = [0] * (2 * self.width)
        self._fill(0, n, units)
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @classmethod
    def restored(cls, table: WordTable, leaves: list[str], tokens: list[int], chars: list[int]) -> TokenTree:
        """The tree that had these ``leaves`` and sums."""
        tree = cls("", table)
        tree.leaves, tree.tokens, tree.chars, tree.width = list(leaves), list(tokens), list(chars), len(tokens) // 2
        return tree

    def _fill(self, first: int, n: int, units: list[str]) -> None:
        """Deals ``units`` evenly to ``n`` leaves from ``first`` on, and counts their tokens.

        Leaves that an edit has brought together part again this way, so that a
        text full of edits does not end up in one growing leaf.
        """
        self.table.learn([units])
        for i in range(n):
            part = units[i * len(units) // n:(i + 1) * len(units) // n]
            leaf = self.leaves[first + i] = "".join(part)
            self.chars[self.width + first + i] = len(leaf)
            self.tokens[self.width + first + i] = self.table.count(part)

    def _add_up(self, node: int) -> None:
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position`` and the leaf's first position."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, end: int, replacement: str) -> int:
        """Puts ``replacement`` in place of characters ``start`` to ``end``; returns how many were encoded."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, at = self.find(max(start - 1, 0)) if size else (0, 0)
        last, _ = self.find(min(end, size - 1)) if size else (0, 0)
        old = "".join(self.leaves[first:last + 1])
        new = old[:start - at] + replacement + old[end - at:]
        if not self.leaves:
            self.leaves = [""]
        self._fill(first, last - first + 1, split_units(new))
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return len(new)


COUNTS = "n_tokens_before long, n_tokens long, n_chars long, n_chars_encoded long"
TREE = "leaves array<string>, tokens array<int>, chars array<int>"
EDITS = "array<struct<start:int,end:int,replacement:string>>"


def apply_edits(tree: TokenTree, edits: list[dict]) -> int:
    """Applies ``edits`` from the last position to the first; returns how many characters were encoded."""
    encoded, limit = 0, tree.chars[1]
    for start, i in sorted(((e["start"] or 0, i) for i, e in enumerate(edits)), reverse=True):
        encoded += tree.edit(start, min(edits[i]["end"] or 0, limit), edits[i]["replacement"] or "")
        limit = min(limit, start)
    return encoded


def count_after_edits(docs: DataFrame, tokenizer_path: str, keep_trees: bool = False) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of (``start``,
    ``end``, ``replacement``) in characters of the original text; other columns
    are ignored. Edits apply from the last position to the first, those that
    start together in reverse order of the array; an edit that overlaps a later
    one ends where that one starts. A null text is empty, null edits are none,
    a null replacement deletes. Positions past the end count as the end.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens_before``,
    ``n_tokens``, ``n_chars`` (after the edits) and ``n_chars_encoded`` (what
    the edits made it encode again). With ``keep_trees``, ``tree`` follows: give
    it to ``count_after_more_edits`` with the next edits.
    """

    @F.pandas_udf(f"{COUNTS}, {TREE}" if keep_trees else COUNTS)
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table = word_table(tokenizer_path)
        for texts, edits in batches:
            yield _counted((TokenTree(text, table) for text in texts), edits, keep_trees)

    return _with_counts(docs, run(F.coalesce("text", F.lit("")), _edits()), keep_trees)


def count_after_more_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The same, with ``tree`` again, for documents whose trees were kept: only what the edits touch is encoded.

    ``docs`` has ``doc_id``, ``tree`` and ``edits``, in characters of the text
    that the tree stands for. A null tree is that of an empty text.
    """

    @F.pandas_udf(f"{COUNTS}, {TREE}")
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        table = word_table(tokenizer_path)
        for leaves, tokens, chars, edits in batches:
            trees = (TokenTree("", table) if own[0] is None else TokenTree.restored(table, *own) for own in zip(leaves, tokens, chars))
            yield _counted(trees, edits, True)

    return _with_counts(docs, run("tree.leaves", "tree.tokens", "tree.chars", _edits()), True)


def _edits() -> Column:
    return F.coalesce(F.col("edits").cast(EDITS), F.array().cast(EDITS))


def _counted(trees: Iterable[TokenTree], edits: pd.Series, keep_trees: bool) -> pd.DataFrame:
    rows = []
    for tree, own in zip(trees, edits):
        before = tree.tokens[1]
        encoded = apply_edits(tree, own)
        rows.append((before, tree.tokens[1], tree.chars[1], encoded, *((tree.leaves, tree.tokens, tree.chars) if keep_trees else ())))
    names = ["n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded", "leaves", "tokens", "chars"]
    return pd.DataFrame(rows, columns=names if keep_trees else names[:4])


def _with_counts(docs: DataFrame, counted: Column, keep_trees: bool) -> DataFrame:
    found = docs.select("doc_id", counted.alias("counted"))
    counts = [f"counted.{name}" for name in ("n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded")]
    tree = F.struct("counted.leaves", "counted.tokens", "counted.chars").alias("tree")
    return found.select("doc_id", *counts, *([tree] if keep_trees else []))
