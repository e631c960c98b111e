"""Scores texts with a context-tree weighting model over bytes, beside a word-count baseline.

Each byte is coded as eight binary decisions. For every decision, every context
of up to ``DEPTH`` preceding bytes has a Krichevsky-Trofimov estimate from its
training counts, and context-tree weighting mixes the estimates of all depths:
a node's weight for stopping there comes from how well it and its subtree would
have coded the training texts. A context never seen in training has no say.

The model is a table with a row per byte string and per word. Texts are dealt
into blocks; a block asks for the rows of its own strings and words only, so no
task holds the whole model.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import staged

DEPTH = 5
END = b"\xff"  # never part of a UTF-8 text
BLOCK_BYTES = 16_000_000
SLICE_BYTES = 1_000_000
GROUP_STRINGS = 20_000  # byte strings whose trees one group holds, about
LOG2 = np.log(2)


def as_bytes(text: str | None) -> bytes:
    """The text as the model sees it: UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower()


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte, and an end mark, of every text behind its ``DEPTH`` preceding ones, as one number; starts of texts."""
    sizes = np.array([len(t) for t in texts]) + 1
    data = np.frombuffer(b"".join(part for t in texts for part in (END * DEPTH, t, END)), "u1")
    starts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * DEPTH, sizes)
    whole = np.zeros(len(data) - DEPTH, "i8")
    for i in range(DEPTH + 1):
        whole <<= 8
        whole |= data[i:len(data) - DEPTH + i]
    return whole[at], starts


def slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(as_bytes(text))
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def sorted_distinct(numbers: np.ndarray) -> np.ndarray:
    """Distinct numbers in ascending order, by sorting: several times faster than the hash table of a plain ``np.unique``."""
    ordered = np.sort(numbers)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in ascending order, and the sum of the counts of each."""
    order = np.argsort(numbers, kind="stable")  # merges parts that are in order already
    ordered = numbers[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.add.reduceat(counts[order], first)


def _count_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of a batch's strings, added up here so that few rows leave the task, but never over many strings at once."""
    for batch in batches:
        for learn, texts in batch.groupby("learn")["text"]:
            strings, n = np.array([], "i8"), np.array([], "i8")
            for part in slices(texts):
                more = np.unique(byte_strings(part)[0], return_counts=True)
                strings, n = summed(*map(np.concatenate, zip((strings, n), more)))
                if len(strings) > 500_000:
                    yield pd.DataFrame({"string": strings, "n": n * int(learn)})
                    strings, n = strings[:0], n[:0]
            yield pd.DataFrame({"string": strings, "n": n * int(learn)})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(as_bytes(text).split())
            if len(counts) > 500_000:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def log_gamma(z: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up, where it is exact to double precision."""
    shift = np.log(math.prod(z + i for i in range(8)))
    z = z + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


class StringIndex:
    """Finds strings in a sorted table; most by a slot computed from the string, the others by bisection."""

    SLOTS = 22

    def __init__(self, table: np.ndarray):
        self.table = table
        self.rows = np.zeros(1 << self.SLOTS, "i4")
        self.rows[self._slot(table)] = np.arange(len(table))

    def _slot(self, strings: np.ndarray) -> np.ndarray:
        return (strings.view("u8") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOTS)

    def find(self, strings: np.ndarray) -> np.ndarray:
        rows = self.rows[self._slot(strings)]
        other = np.flatnonzero(self.table[rows] != strings)
        rows[other] = np.searchsorted(self.table, strings[other])
        return rows


class Level:
    """Nodes of one context length for one of the eight decisions."""

    def __init__(self, keys: np.ndarray, bit: np.ndarray, n: np.ndarray, deeper: Level | None):
        self.keys, self.first, self.of = np.unique(keys, return_index=True, return_inverse=True)
        self.ones = np.bincount(self.of, n * bit)
        self.zeros = np.bincount(self.of, n) - self.ones
        own = log_estimate(self.zeros, self.ones)
        if deeper is None:
            self.log_weighted, self.stop = own, np.ones(len(own))
        else:
            below = np.bincount(self.of[deeper.first], deeper.log_weighted, len(own))
            self.log_weighted = np.logaddexp(own, below) - LOG2
            self.stop = np.exp(own - LOG2 - self.log_weighted)


def levels(strings: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[Level]]]:
    """For each decision: its place in the byte, its outcome, and the nodes of context lengths 2 to ``DEPTH``."""
    symbol, context = strings & 0xFF, strings >> 8
    for i in range(8):
        place, bit = symbol >> (8 - i) | 1 << i, symbol >> (7 - i) & 1
        found: list[Level] = []
        for depth in range(DEPTH, 1, -1):
            keys = (context & (1 << 8 * depth) - 1) << 8 | place
            found.insert(0, Level(keys, bit, n, found[0] if found else None))
        yield place, bit, found


def _top_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts and weights of the nodes of context length 2, by the node of length 1 above them."""
    tops = [pd.DataFrame({"node": top.keys & 0xFFFF, "zeros": top.zeros, "ones": top.ones, "below": top.log_weighted})
            for _, _, (top, *_) in levels(rows["string"].to_numpy(), rows["n"].to_numpy())]
    return pd.concat(tops)


def _joined(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` nodes from those below them: zeros, ones and weight for stopping there; and their weighted logs."""
    zeros, ones, below = (np.bincount(nodes, x, size) for x in (zeros, ones, below))
    own = log_estimate(zeros, ones)
    log_weighted = np.logaddexp(own, below) - LOG2
    return np.stack([zeros, ones, np.exp(own - LOG2 - log_weighted)]), log_weighted


def string_scores(counts: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of every string after the bytes before it: ``string``, ``score``.

    ``counts`` has ``string`` and ``n``, the training count, which may be 0; it
    is read several times. Strings are grouped by their two preceding bytes.
    Subtrees of different groups meet only in the nodes of context lengths 0
    and 1, of which there are at most 65,536.
    """
    groups = 1 + counts.count() // GROUP_STRINGS
    trees = counts.groupBy(F.pmod(F.xxhash64(F.expr("string >> 8 & 65535")), F.lit(groups)).alias("trees"))
    tops = trees.applyInPandas(_top_nodes, "node long, zeros double, ones double, below double").groupBy("node").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below")).toPandas()
    after_one, log_weighted = _joined(*(tops[c].to_numpy() for c in ("node", "zeros", "ones", "below")), 1 << 16)
    root, _ = _joined(np.arange(1 << 16) & 0xFF, after_one[0], after_one[1], log_weighted, 1 << 8)

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        strings, score = rows["string"].to_numpy(), np.zeros(len(rows))
        before = strings & 0xFF00
        for place, bit, deeper in levels(strings, rows["n"].to_numpy()):
            nodes = [root[:, place], after_one[:, before | place],
                     *((level.zeros[level.of], level.ones[level.of], level.stop[level.of]) for level in deeper)]
            final, mixed, carry = 0.5, 0.0, 1.0
            for zeros, ones, stop in nodes:
                total = zeros + ones
                here = (np.where(bit == 1, ones, zeros) + 0.5) / (total + 1)
                final = np.where(total > 0, mixed + carry * here, final)
                mixed = mixed + carry * stop * here
                carry = carry * (1 - stop)
            score += np.log10(final)
        return pd.DataFrame({"string": strings, "score": score})

    return trees.applyInPandas(predict, "string long, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every text with models learned from the texts marked ``learn``.

    ``docs`` has ``doc_id``, ``text`` and ``learn`` (boolean, null: false);
    other columns are ignored. A null text is empty and has only its end.

    Returns one row per row of ``docs``: ``doc_id``; ``n_tokens``, words and one
    end; ``n_known``, those seen in training; ``train_tokens``; ``base_score``,
    the sum of log10 of add-one estimates of the tokens; ``score``, log10 of
    the byte model's probability of the text and its end.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    strings = staged(docs.select("text", "learn").mapInPandas(_count_strings, "string long, n long").groupBy("string").agg(
        F.sum("n").alias("n")), "string-counts")
    words = staged(docs.filter("learn").select("text").mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    ends, size = docs.agg(F.count_if("learn"), F.sum(F.octet_length("text"))).first()
    distinct, total = words.agg(F.count(F.lit(1)), F.sum("n")).first()
    total, distinct = (total or 0) + ends, distinct + (ends > 0)

    blocks = max(1, -(-(size or 0) // BLOCK_BYTES))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), "doc_id", "text")

    result = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "words": pa.float64(), "score": pa.float64()})

    def own_strings(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.array([], "i8")
        for part in slices(rows["text"]):
            found = sorted_distinct(np.concatenate([found, byte_strings(part)[0]]))
        return pd.DataFrame({"block": rows["block"].iloc[0], "string": found})

    def own_words(rows: pd.DataFrame) -> pd.DataFrame:
        found: set[bytes] = set()
        for text in rows["text"]:
            found.update(as_bytes(text).split())
        return pd.DataFrame({"block": rows["block"].iloc[0], "word": list(found)})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows):
            return result.empty_table()
        is_word = pc.is_valid(answers["word"])
        words_here = answers.select(["word", "value"]).filter(is_word)
        known = dict(zip(words_here["word"].to_numpy(), words_here["value"].to_numpy().tolist()))
        known[END] = float(ends)
        answers = answers.select(["string", "value"]).filter(pc.invert(is_word)).sort_by("string")
        index, values = StringIndex(answers["string"].to_numpy()), answers["value"].to_numpy()
        out = []
        for part in slices(text.as_py() for text in rows["text"]):
            found, starts = byte_strings(part)
            scores = np.add.reduceat(values[index.find(found)], starts)
            for text, own in zip(part, scores):
                tokens = [*text.split(), END]
                counts = np.fromiter(map(known.get, tokens, repeat(0.0)), "f8", len(tokens))
                out.append((len(counts), int((counts > 0).sum()), np.log10(counts + 1).sum(), own))
        return pa.table([rows["doc_id"].cast(pa.int64()), *map(pa.array, zip(*out))], schema=result)

    strings_of, words_of = (dealt.groupBy("block").applyInPandas(own, f"block long, {key}") for own, key in (
        (own_strings, "string long"), (own_words, "word binary")))
    answers = strings_of.join(string_scores(strings), "string").select(
        "block", "string", F.lit(None).cast("binary").alias("word"), F.col("score").alias("value")).unionByName(
        words_of.join(words, "word").select("block", F.lit(-1).cast("long").alias("string"), "word", F.col("n").cast("double").alias("value")))
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, words double, score double")
    base = F.col("words") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                        base.alias("base_score"), "score")
