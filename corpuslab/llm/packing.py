"""Packs token lists of any length into fixed-size training sequences.

Full windows are cut off first; what is left of each document is shorter than
a window. Only the number of leftovers of each length matters for packing, so
one small table of counts describes any corpus. Minimum bin slack works on that
table: a bitset of reachable sums picks the multiset of lengths closest to the
capacity, and as many sequences are filled that way as the counts allow. If a
sequence would keep slack, a piece of exactly that length is cut from another
leftover. The last, incomplete sequences get sizes that are powers of two.

A document finds its place by its number among the leftovers of its length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.bpe import encode
from corpuslab.llm.common import staged
from corpuslab.operators.ordering import with_positions


def closest_fill(counts: list[int], capacity: int) -> tuple[dict[int, int], int]:
    """Lengths, with how often to take each, whose sum comes closest to ``capacity``; and the slack left."""
    reached, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in range(min(capacity, len(counts) - 1), 0, -1):
        left, take = min(counts[length], capacity // length), 1
        while left and not reached >> capacity:
            take = min(take, left)
            more = reached | (reached << take * length) & within
            if more != reached:
                steps.append((length, take, reached))
                reached = more
            left -= take
            take *= 2
    at = total = reached.bit_length() - 1
    picked: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            picked[length] = picked.get(length, 0) + take
            at -= take * length
    return picked, capacity - total


class Step(NamedTuple):
    """Where leftovers of one length go, from number ``first`` on.

    ``each`` of them go into one sequence, from ``offset`` on. With ``cut``,
    only that many tokens do, and the rest becomes leftover number
    ``rest_first`` and so on of its own length.
    """

    first: int
    each: int
    sequence: int
    offset: int
    cut: int
    rest_first: int


class Plan:
    """The steps for every length, made from the number of leftovers of each length."""

    def __init__(self, counts: list[int], capacity: int):
        left, made = list(counts), list(counts)
        self.steps: list[list[Step]] = [[] for _ in counts]
        self.sequences = 0
        total = sum(length * n for length, n in enumerate(counts))
        while total:
            size = capacity if total >= capacity else 1 << (total.bit_length() - 1)
            picked, slack = closest_fill(left, size)
            repeats = min((left[length] // n for length, n in picked.items()), default=total)
            if slack:  # whatever is not picked is longer than the slack, else it would have been picked
                cut = max(length for length, n in enumerate(left) if n > picked.get(length, 0))
                repeats = min(repeats, left[cut] // (picked.get(cut, 0) + 1))
            repeats = min(repeats, total // size)
            offset = 0
            for length, n in picked.items():
                self.steps[length].append(Step(made[length] - left[length], n, self.sequences, offset, 0, 0))
                left[length] -= n * repeats
                offset += n * length
            if slack:
                rest = cut - slack
                self.steps[cut].append(Step(made[cut] - left[cut], 1, self.sequences, offset, slack, made[rest]))
                left[cut] -= repeats
                left[rest] += repeats
                made[rest] += repeats
            self.sequences += repeats
            total -= repeats * size
        self.firsts = [[step.first for step in steps] for steps in self.steps]

    def place(self, length: int, number: int) -> Iterator[tuple[int, int, int]]:
        """Pieces (length, sequence, offset) of leftover ``number`` of ``length``, in order."""
        while length:
            step = self.steps[length][bisect_right(self.firsts[length], number) - 1]
            sequence, slot = divmod(number - step.first, step.each)
            yield step.cut or length, step.sequence + sequence, step.offset + slot * length
            length, number = (length - step.cut, step.rest_first + sequence) if step.cut else (0, 0)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs the tokens of every document, each ended by ``end_id``, into sequences of ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has only its end token. Rows with equal ids are packed separately.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (packed, see ``bpe``), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Sequences are full, but for the last ones,
    whose sizes are powers of two; no sequence has padding.
    """
    end = F.lit(end_id.to_bytes(4, "little"))
    tokens = staged(docs.select("doc_id", F.concat(encode(F.col("text"), tokenizer_path, by_words=False), end).alias("ids"),
                                F.monotonically_increasing_id().alias("row_id")), "tokens")
    sizes = tokens.select("row_id", (F.length("ids") / 4).cast("long").alias("doc_tokens"))
    sizes = with_positions(sizes.withColumn("rest", F.col("doc_tokens") % capacity), ["rest"], ["row_id"], "number")

    counts = [0] * capacity
    for row in sizes.groupBy("rest").count().collect():  # at most one row per length below the capacity
        counts[row["rest"]] = row["count"]
    plan, rows = Plan(counts, capacity), sum(counts)
    before = [sum(counts[:length]) for length in range(capacity)]

    @F.pandas_udf("array<struct<start:long,length:long,sequence_id:long,offset:long>>")
    def place(n_tokens: pd.Series, number: pd.Series) -> pd.Series:
        found = []
        for n, k in zip(n_tokens.tolist(), number.tolist()):
            full, rest = divmod(n, capacity)
            own = plan.sequences + before[rest] + k  # full windows: numbered apart by document, then by window
            pieces = [(i * capacity, capacity, own + i * rows, 0) for i in range(full)]
            start = full * capacity
            for length, sequence, offset in plan.place(rest, k):
                pieces.append((start, length, sequence, offset))
                start += length
            found.append([dict(zip(("start", "length", "sequence_id", "offset"), piece)) for piece in pieces])
        return pd.Series(found, dtype=object)

    placed = sizes.select("row_id", "doc_tokens", place("doc_tokens", "number").alias("pieces"))
    pieces = tokens.join(placed, "row_id").select("doc_id", "ids", "doc_tokens", F.explode_outer("pieces").alias("p"))
    part = F.substring("ids", (F.col("p.start") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int"))
    return pieces.select("doc_id", "p.start", "p.length", part.alias("ids"), "doc_tokens",
                         "p.sequence_id", "p.offset")
