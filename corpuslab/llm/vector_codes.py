"""Compresses integer vectors to short codes: one codebook entry for each part of a vector.

Codebooks are learned by ball k-means. An entry and its vectors form a ball.
Entries farther apart than twice the ball's radius are no neighbours and are
never compared. Within a ball, half the distance to the nearest neighbour
bounds a core whose vectors stay, and half the distances to the others bound
rings: a vector in the n-th ring is compared with the n nearest neighbours
only. All comparisons are of integers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import discard, staged


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.square(a - b).sum(-1)


def nearest(x: np.ndarray, own: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to every row of ``x``, ties to the lower one, and its squared distance.

    ``own`` is the entry that each row had before; any will do.
    """
    gaps = np.stack([squared(book, entry) for entry in book])
    np.fill_diagonal(gaps, -1)  # an entry comes first among its neighbours
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    best, distance = own.copy(), squared(x, book[own])
    start = distance.copy()
    radius = np.zeros(len(book), "i8")
    np.maximum.at(radius, own, start)
    neighbours = (gaps <= 4 * radius[:, None]).sum(1)
    ring = np.arange(len(x))
    for rank in range(1, neighbours[own].max(initial=0)):
        ring = ring[gaps[own[ring], rank] <= 4 * start[ring]]
        found = order[own[ring], rank]
        d = squared(x[ring], book[found])
        closer = (d < distance[ring]) | ((d == distance[ring]) & (found < best[ring]))
        best[ring[closer]], distance[ring[closer]] = found[closer], d[closer]
    return best, distance


def assigner(codebooks: np.ndarray):
    """One round over batches of the state table: new codes for all parts, and the error of each vector."""
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, parts, width)
            codes = batch["codes"].flatten().to_numpy().reshape(batch.num_rows, parts)
            found = [nearest(x[:, i], codes[:, i], book) for i, book in enumerate(codebooks)]
            codes = pa.array(np.stack([code for code, _ in found], axis=1).astype("i4").ravel())
            ends = pa.array(np.arange(0, len(codes) + 1, parts, dtype="i4"))
            new = {"codes": pa.ListArray.from_arrays(ends, codes), "error": pa.array(sum(d for _, d in found))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names], names=batch.schema.names)

    return run


def moved_to_means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the rounded-down mean of its parts; unused entries stay."""
    parts, _, width = codebooks.shape
    pieces = state.select(F.posexplode("codes").alias("part", "entry"), "vector").withColumn(
        "piece", F.slice("vector", F.col("part") * width + 1, width))
    sums = pieces.groupBy("part", "entry").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.sum(F.get("piece", F.lit(i))) for i in range(width)]).alias("total")).collect()
    codebooks = codebooks.copy()
    for row in sums:
        codebooks[row["part"], row["entry"]] = [total // row["n"] for total in row["total"]]
    return codebooks


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) after ``rounds`` updates.

    ``vectors`` has ``id`` (long) and ``vector`` (array of longs); other
    columns stay, but for ``codes`` and ``error``, which are replaced. Null
    vectors take no part, nor do those of another length than most. Vectors are
    filled up with zeros to a multiple of ``parts``. Codebooks start as the
    parts of the vectors with the smallest ids (null ids last); fewer vectors
    than ``entries`` make smaller codebooks. Results are exact while squared
    distances fit a long.

    The table has ``codes``, the entry of every part, and ``error``, the
    squared distance to these entries. Every round reads and writes it once;
    only one sum for each entry reaches the driver.
    """
    usable = vectors.dropna(subset=["vector"])
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    width = max(1, -(-size // parts))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), parts * width - size))
    state = usable.filter(F.size("vector") == size).withColumns({
        "vector": filled, "codes": F.array_repeat(F.lit(0), parts), "error": F.lit(0).cast("long")})
    first = [row["vector"] for row in state.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()]
    codebooks = np.array(first, "i8").reshape(len(first), parts, width).transpose(1, 0, 2)
    if not first:
        return state, codebooks
    schema, previous = state.schema, None
    for done in range(rounds + 1):
        state = staged(state.mapInArrow(assigner(codebooks), schema), "codebook-round")
        if previous is not None:
            discard(previous)
        if done < rounds:
            previous, codebooks = state, moved_to_means(state, codebooks)
    return state, codebooks
