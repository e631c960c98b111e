"""Finds and cuts long passages that occur more than once in a corpus, by suffix order.

Sorting every suffix of a corpus would move many times its size. Three steps
lead to the few suffixes that matter, and lose none:

1. Every window of ``length`` bytes is keyed by the smallest hash among its
   64-byte grams. Equal windows have equal keys, and neighbouring windows
   mostly share one, so a text becomes short runs of windows with one key.
2. Runs whose key occurs once cannot repeat. Runs that are equal as a whole
   repeat in full; one of them stands for all.
3. What remains are different runs with a common key, at the edges of repeated
   passages. Their suffixes are sorted by their first ``length`` bytes, then by
   position. The nearest smaller positions before and after a suffix in this
   order give its longest match with an earlier one: the longest-previous-factor
   array, cut off at ``length``. Suffixes that reach ``length`` are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import staged

SLICE = 1 << 17  # bytes hashed at a time, to stay in the processor's cache
BLOCK = 1 << 20  # bytes of runs sorted at a time
MAX_RUNS = 20_000  # different runs with one key that are sorted together


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = b * np.uint64(0x9E3779B97F4A7C15)
    x ^= a
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def _doubled(values: np.ndarray, step: int, size: int, join) -> np.ndarray:
    """Joins values of ``step`` positions into values of ``size`` positions, in doubling steps."""
    while step * 2 <= size:
        values = join(values[:-step], values[step:])
        step *= 2
    return join(values[:step - size], values[size - step:]) if step < size else values


def window_runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key: keys, digests of the whole runs, first windows, numbers of windows, weights.

    The weight is 2 where the gram behind the key occurs twice in the run: its
    windows may then repeat each other, and 1 elsewhere.
    """
    gram = 1 << (length // 3).bit_length() - 1
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    eights = _mix(eights, eights >> np.uint64(31))
    grams = _doubled(eights, 8, gram, _mix)
    keys = _doubled(grams, 1, length - gram + 1, np.minimum)
    digests = _doubled(grams, gram, length, _mix)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    most = length - gram + 1  # longer runs, of text that repeats itself, are split: neighbours must overlap
    parts = -(-size // most)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, size = np.repeat(first, parts) + inner * most, np.minimum(np.repeat(size, parts) - inner * most, most)
    reach = size + most - 1  # grams within the run's windows
    begin = np.cumsum(reach) - reach
    within = np.arange(reach.sum()) + np.repeat(first - begin, reach)
    weight = 1 + (np.add.reduceat(grams[within] == np.repeat(keys[first], reach), begin, dtype="i4") > 1)
    return keys[first], _mix(digests[first], digests[first + size - 1]) + size.astype("u8"), first, size, weight


RUN = "key long, digest long, doc_id long, first int, size int, weight int"


def _find_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if len(data) < length:
                    continue
                found = [window_runs(data[at:at + SLICE + length - 1], length) for at in range(0, len(data) - length + 1, SLICE)]
                for i, (keys, digests, first, size, weight) in enumerate(found):
                    yield doc_id.as_py(), keys, digests, first + i * SLICE, size, weight

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = [], 0

        def flush() -> pa.RecordBatch:
            ids, keys, digests, first, size, weight = zip(*part)
            counts = [len(k) for k in keys]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view("i8")), pa.array(np.concatenate(digests).view("i8")),
                 pa.array(np.repeat(np.array(ids, "i8"), counts)), pa.array(np.concatenate(first).astype("i4")),
                 pa.array(np.concatenate(size).astype("i4")), pa.array(np.concatenate(weight).astype("i4"))],
                ["key", "digest", "doc_id", "first", "size", "weight"])

        for found in run(batches):
            part.append(found)
            n += len(found[1])
            if n >= 50_000:
                yield flush()
                part, n = [], 0
        if part:
            yield flush()

    return gather


def _shared_with_smaller(positions: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What each suffix has in common with the nearest one before it, in suffix order, that has a smaller position."""
    place = np.r_[np.iinfo("i8").min, positions]  # ahead of all others: a row that ends every search
    near = np.maximum(np.arange(len(place)) - 1, 0)
    shared = np.r_[0, common]
    looking = np.flatnonzero(place[near] > place)
    while len(looking):  # all between a row and its ``near`` one are larger, so the search goes on from that one's
        at = near[looking]
        shared[looking] = np.minimum(shared[looking], shared[at])
        near[looking] = near[at]
        looking = looking[place[near[looking]] > place[looking]]
    return shared[1:]


def longest_previous(positions: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The longest match of each suffix with one of smaller position.

    ``positions`` are in suffix order; ``common`` is the length of the prefix
    that each suffix shares with the one before it (0 for the first).
    """
    after = _shared_with_smaller(positions[::-1], np.r_[0, common[:0:-1]])[::-1]
    return np.maximum(_shared_with_smaller(positions, common), after)


def repeated_windows(runs: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Byte spans of ``runs`` (``doc_id``, ``first``, ``size``, ``data``) whose windows repeat among them."""
    runs = runs.sort_values(["doc_id", "first"])
    data, size = runs["data"].tolist(), runs["size"].to_numpy()
    text = np.frombuffer(b"".join(data), "u1")
    start = np.cumsum([0, *map(len, data)][:-1])
    owner = np.repeat(np.arange(len(runs)), size)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, length)[start[owner] + inner]
    order = np.argsort(suffixes.view(f"S{length}").ravel(), kind="stable")  # ties stay in order of position
    common = [[0]]
    for at in range(0, len(order) - 1, 20_000):
        part = suffixes[order[at:at + 20_001]]
        differ = part[1:] != part[:-1]
        common.append(np.where(differ.any(1), differ.argmax(1), length))
    common = np.concatenate(common)
    longest = longest_previous(order, common)
    if not keep_first:
        longest = np.maximum(longest, longest_previous(-order, common))  # the same for later positions
    matched = np.zeros(len(order), bool)
    matched[order[longest >= length]] = True
    hit, at = owner[matched], inner[matched]
    low, high = np.full(len(runs), length), np.full(len(runs), -1)
    np.minimum.at(low, hit, at)
    np.maximum.at(high, hit, at)
    spans = pd.DataFrame({"doc_id": runs["doc_id"].to_numpy(), "start": runs["first"].to_numpy() + low,
                          "end": runs["first"].to_numpy() + high + length})
    return spans[high >= 0]


def _sort_suffixes(length: int, keep_first: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; blocks end where a key ends."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            block = np.cumsum(rows["data"].map(len).to_numpy()) // BLOCK
            keys = rows["key"].to_numpy()
            new_key = np.r_[False, keys[1:] != keys[:-1]]
            block = np.maximum.accumulate(np.where(new_key | (np.arange(len(rows)) == 0), block, 0))
            last = block == (block[-1] if len(block) else 0)
            for _, part in rows[~last].groupby(block[~last]):
                yield repeated_windows(part, length, keep_first)
            rest = rows[last]
        if rest is not None and len(rest):
            yield repeated_windows(rest, length, keep_first)

    return run


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that occur elsewhere in ``docs``.

    With ``keep_first``, an occurrence counts only if there is an earlier one,
    by ``doc_id`` and position. ``docs`` has ``doc_id``, never null, and
    ``text``. Returns ``doc_id``, ``start``, ``end``; spans may overlap.
    """
    runs = docs.mapInArrow(_find_runs(length), RUN)
    keys = staged(runs.groupBy("key").agg(F.sum("weight").alias("n")).filter("n > 1").select("key"), "repeated-keys")
    runs = staged(runs.join(keys, "key", "left_semi"), "runs")
    place = F.struct("doc_id", "first", "size", "weight")
    kinds = staged(runs.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("p")), "run-kinds")

    copies = runs.join(kinds.filter("n > 1").select("key", "digest", F.col("p.doc_id").alias("d"), F.col("p.first").alias("f")),
                       ["key", "digest"])
    if keep_first:
        copies = copies.filter("doc_id != d or first != f")
    full = copies.select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("size") + length - 1).alias("end"))

    shared = kinds.groupBy("key").agg(F.sum("p.weight").alias("kinds")).filter("kinds > 1")
    edges = kinds.join(shared, "key").select("key", "kinds", "p.*")
    data = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("size") + length - 1)
    edges = edges.join(docs, "doc_id").select("key", "kinds", "doc_id", "first", "size", data.alias("data"))
    few = edges.filter(F.col("kinds") <= MAX_RUNS).drop("kinds").repartition("key").sortWithinPartitions("key").mapInPandas(
        _sort_suffixes(length, keep_first), "doc_id long, start int, end int")
    return full.unionByName(few).unionByName(_spread_windows(edges.filter(F.col("kinds") > MAX_RUNS), length, keep_first))


def _spread_windows(edges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for keys with too many different runs for one task: windows meet by digest, wherever they are."""
    windows = edges.select("doc_id", "first", "data", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("i"))
    windows = windows.select("doc_id", (F.col("first") + F.col("i")).alias("start"),
                             F.unhex(F.sha2(F.substring("data", F.col("i") + 1, F.lit(length)), 256)).alias("window"))
    seen = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("p"))
    found = windows.join(seen.filter("n > 1"), "window")
    if keep_first:
        found = found.filter("doc_id != p.doc_id or start != p.start")
    return found.select("doc_id", "start", (F.col("start") + length).alias("end"))


def cut(text: Column, spans: Column, whole_characters: bool = True) -> Column:
    """Struct of ``kept`` (bytes of ``text`` outside ``spans``), ``n_removed`` and ``n_spans`` (maximal runs removed).

    With ``whole_characters``, a character that a span covers in part stays.
    Null texts are empty; null spans are none.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def run(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data, kept, at, removed, n = text.encode(), [], 0, 0, 0
            merged: list[list[int]] = []
            for start, end in np.asarray(own, "i8").reshape(-1, 2)[:, :].tolist() if own is not None and len(own) else []:
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            for start, end in merged:
                while whole_characters and start < end and data[start] & 0xC0 == 0x80:
                    start += 1
                while whole_characters and start < end < len(data) and data[end] & 0xC0 == 0x80:
                    end -= 1
                if start < end:
                    kept.append(data[at:start])
                    at, removed, n = end, removed + end - start, n + 1
            rows.append((b"".join([*kept, data[at:]]), removed, n))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return run(F.coalesce(text, F.lit("")), spans)


def cut_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, whole_characters: bool = True) -> DataFrame:
    """Cuts repeated passages of ``length`` bytes or more out of every text.

    All columns of ``docs`` stay, followed by the struct ``cut`` (see ``cut``),
    which replaces a column of that name. Rows with a null ``doc_id`` stay
    whole. Rows that repeat an id must repeat the text, and count as repeats.
    """
    known = docs.filter(F.col("doc_id").isNotNull())
    spans = repeated_spans(known.select("doc_id", "text"), length, keep_first)
    # One number per end, in order of start: a plain array of longs moves faster than an array of structs.
    spans = spans.groupBy("doc_id").agg(F.flatten(F.transform(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        lambda s: F.array(s["start"].cast("long"), s["end"].cast("long")))).alias("__spans"))
    rows = known.join(spans, "doc_id", "left").unionByName(docs.filter(F.col("doc_id").isNull()), allowMissingColumns=True)
    found = cut(F.col("text"), F.col("__spans"), whole_characters)
    return rows.select(*[c for c in docs.columns if c != "cut"], found.alias("cut"))
