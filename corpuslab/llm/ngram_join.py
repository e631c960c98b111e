"""Links documents whose sets of word n-grams are similar, and groups them.

Overlaps of documents are the product of the document-by-n-gram incidence
matrix with its transpose. Only a small part of it can reach the threshold:

* Two sets that are similar enough share one of the first few n-grams of each
  in any common order (a prefix whose length follows from the set's size), and
  at least as many of them as their sizes demand. The order puts frequent
  n-grams last, so that common lines bring no documents together.
* Documents that share a prefix n-gram are sorted next to each other and
  multiplied block by block, which finds most links with each set moved once.
* The remaining pairs, of documents not yet connected, are accumulated over
  their common prefix n-grams; those below the bound for their sizes are
  dropped and the others compared in full. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from corpuslab.llm.common import staged
from corpuslab.llm.components import connected_components

N_WORDS = 5
PERCENT = 75
EXTRA_PERCENT = 5
MAX_COMMON = 500_000  # frequent n-grams that every worker knows; the others count as equally rare
BLOCK_DOCS = 512
BLOCK_GRAMS = 1_000_000
LARGE = 64  # documents with one prefix n-gram, above which pairs are not listed but multiplied in blocks


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit digests of the distinct word n-grams, lower-cased in A-Z.

    With fewer words than an n-gram has, the whole sequence is one; without words, there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    values = np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))
    n = max(1, len(words) - N_WORDS + 1) if len(words) else 0
    grams = np.full(n, min(len(words), N_WORDS), "u8")
    for i in range(min(len(words), N_WORDS)):
        grams ^= values[i:i + n]
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def common_grams(docs: DataFrame, at_least: int = 20) -> np.ndarray:
    """Frequent n-grams, from the rarest on. Which ones are found affects speed only."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, size = [], 0
        for text in (text for batch in batches for text in batch["text"]):
            part.append(shingles(text))
            size += len(part[-1])
            if size > 2_000_000:
                yield repeated(part)
                part, size = [], 0
        if part:
            yield repeated(part)

    def repeated(part: list[np.ndarray]) -> pd.DataFrame:
        grams, n = np.unique(np.concatenate(part), return_counts=True)
        return pd.DataFrame({"gram": grams[n > 1].view("i8"), "n": n[n > 1]})

    found = docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= at_least).orderBy(F.desc("n"), "gram").limit(MAX_COMMON).toPandas()
    return found["gram"].to_numpy("i8").view("u8")[::-1]


def prefix_length(size: int) -> int:
    """How many first n-grams of a set are compared.

    All but the least overlap, and one more, must hold an n-gram of any similar
    set; every further one raises by one how many they must hold.
    """
    return min(size, size - -(-size * PERCENT // 100) + 1 + size * EXTRA_PERCENT // 100)


def _least_overlap(size: Column) -> Column:
    """N-grams that a set has in common with any similar set, at least."""
    return F.ceil(size * PERCENT / 100)


def _prefixes(common: np.ndarray):
    by_value = np.argsort(common)
    known = common[by_value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = [], 0

        def flush() -> pa.RecordBatch:
            ids, sizes, grams = zip(*part)
            counts = [len(g) for g in grams]
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(grams).view("i8")), pa.array(np.repeat(np.array(ids, "i8"), counts)),
                pa.array(np.repeat(np.array(sizes, "i4"), counts)),
                pa.array(np.concatenate([np.arange(c, dtype="i4") for c in counts]))], ["gram", "doc_id", "size", "rank"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                grams = shingles(text.as_py())
                if not len(grams):
                    continue
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    grams = grams[np.argsort(np.where(known[at] == grams, by_value[at] + 1, 0), kind="stable")]
                size = len(grams)
                part.append((doc_id, size, grams[:prefix_length(size)]))
                n += len(part[-1][2])
                if n >= 50_000:
                    yield flush()
                    part, n = [], 0
        if part:
            yield flush()

    return run


def similar_in_block(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, from the block's product with its transpose."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows_of = owner[np.argsort(column, kind="stable")]
    start = np.cumsum(n) - n
    group = np.arange(len(sets))
    ends = np.cumsum(sizes)
    for i in range(len(sets)):
        own = column[ends[i] - sizes[i]:ends[i]]
        own = own[n[own] > 1]
        if not len(own):
            continue
        count = n[own]
        at = np.arange(count.sum()) + np.repeat(start[own] - np.cumsum(count) + count, count)
        overlap = np.bincount(rows_of[at], minlength=len(sets))
        similar = 100 * overlap >= PERCENT * (sizes[i] + sizes - overlap)
        similar[i] = True
        joined = np.unique(group[similar])
        group[np.isin(group, joined)] = joined[0]
    return [(int(ids[i]), int(ids[g])) for i, g in enumerate(group) if i != g]


def _multiply_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids: list[int] = []
    sets: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for doc_id, grams in zip(batch["doc_id"], batch["grams"]):
            ids.append(doc_id)
            sets.append(np.frombuffer(grams, "u8"))
            size += len(sets[-1])
            if len(ids) >= BLOCK_DOCS or size >= BLOCK_GRAMS:
                yield pd.DataFrame(similar_in_block(np.array(ids), sets), columns=["a", "b"], dtype="int64")
                ids, sets, size = ids[-16:], sets[-16:], 0  # neighbours across the border meet, too
    if ids:
        yield pd.DataFrame(similar_in_block(np.array(ids), sets), columns=["a", "b"], dtype="int64")


@F.pandas_udf(T.BinaryType())
def _packed_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)


@F.pandas_udf(T.LongType())
def _overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, "u8"), np.frombuffer(y, "u8"), assume_unique=True))
                      for x, y in zip(a, b)], dtype="int64")


def _mixed_prefixes(prefixes: DataFrame) -> DataFrame:
    """Rows of the n-grams whose documents are not all connected, with their largest component and number of documents."""
    largest = prefixes.groupBy("gram", "component").count().groupBy("gram").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("n"),
        F.count(F.lit(1)).alias("components")).filter("components > 1")
    return prefixes.join(largest.drop("components"), "gram")


def _links_in_large_groups(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components among documents with a common, frequent prefix n-gram: ``a``, ``b``.

    N-grams with the same largest component mostly have the same documents, and
    are treated as one group. Its documents outside that component are
    multiplied with all of its documents, block by block.
    """
    rows = mixed.filter(F.col("n") > LARGE).groupBy("largest", "doc_id").agg(F.first("component").alias("component"))
    sizes = rows.groupBy("largest").agg((F.floor(F.count(F.lit(1)) / BLOCK_DOCS) + 1).cast("int").alias("parts"))
    rows = staged(rows.join(sizes, "largest").join(sets.select("doc_id", "grams"), "doc_id"), "large-groups")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    columns = ["largest", "row_part", "column_part", "doc_id", "component", "grams"]
    outside = rows.filter("component != largest").withColumn("row_part", own).withColumn("column_part", every).select(columns)
    heads = outside.select("largest", "row_part").distinct()
    everyone = rows.withColumn("column_part", own).join(heads, "largest").select(columns).toDF(*columns)

    def multiply(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        joined: dict[int, int] = {}

        def root(component: int) -> int:
            while component in joined:
                component = joined[component]
            return component

        if len(rows) and len(columns):
            sets = [np.frombuffer(x, "u8") for x in columns["grams"]]
            sizes = np.array([len(s) for s in sets])
            grams = np.concatenate(sets)
            order = np.argsort(grams)
            grams, owner = grams[order], np.repeat(np.arange(len(sets)), sizes)[order]
            for doc_id, component, packed in zip(rows["doc_id"], rows["component"], rows["grams"]):
                own = np.frombuffer(packed, "u8")
                start, end = np.searchsorted(grams, own), np.searchsorted(grams, own, "right")
                n = end - start
                overlap = np.bincount(owner[np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)], minlength=len(sets))
                similar = 100 * overlap >= PERCENT * (len(own) + sizes - overlap)
                linked = columns[similar].drop_duplicates("component")
                for other, its_component in zip(linked["doc_id"], linked["component"]):
                    one, two = root(component), root(its_component)
                    if one != two:  # links within what the block has joined already add nothing
                        joined[one] = two
                        found.append((doc_id, other))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    keys = ["largest", "row_part", "column_part"]
    return outside.groupBy(keys).cogroup(everyone.groupBy(keys)).applyInPandas(multiply, "a long, b long")


def _pairs_in_small_groups(mixed: DataFrame) -> DataFrame:
    """Pairs in different components whose common, less frequent prefix n-grams allow the threshold: ``a``, ``b``.

    One side of a pair is always outside the n-gram's largest component. Pairs
    that also share a frequent prefix n-gram are found in its large group.
    """
    mixed = mixed.filter(F.col("n") <= LARGE)
    a = mixed.filter("component != largest").select("gram", F.col("doc_id").alias("a"), F.col("size").alias("size_a"),
                                                    F.col("component").alias("component_a"))
    pairs = a.join(mixed, "gram").filter(
        (F.col("component") != F.col("component_a")) & ((F.col("component") == F.col("largest")) | (F.col("a") < F.col("doc_id")))
        & (100 * F.least("size", "size_a") >= PERCENT * F.greatest("size", "size_a")))
    pair = [F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b"),
            F.when(F.col("a") < F.col("doc_id"), F.col("size_a")).otherwise(F.col("size")).alias("size_a"),
            F.when(F.col("a") < F.col("doc_id"), F.col("size")).otherwise(F.col("size_a")).alias("size_b")]
    counted = pairs.select(*pair).groupBy("a", "b", "size_a", "size_b").count()
    overlap = F.ceil((F.col("size_a") + F.col("size_b")) * PERCENT / (100 + PERCENT) - 1e-6)
    behind = [F.greatest(F.lit(0), _least_overlap(F.col(s)) - 1 - F.floor(F.col(s) * EXTRA_PERCENT / 100))
              for s in ("size_a", "size_b")]  # n-grams after the prefix
    least = overlap - F.greatest(*behind)
    return counted.filter(F.col("count") >= least).select("a", "b")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups documents linked by a Jaccard similarity of word 5-grams of 0.75 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null texts
    and texts without words have no n-grams and no links. Rows with a null id
    are left out. Rows that repeat an id count as one document, with the links
    of each.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    prefixes = docs.mapInArrow(_prefixes(common_grams(docs)), "gram long, doc_id long, size int, rank int")
    prefixes = staged(prefixes.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram"))).filter("n > 1 or rank = 0"),
                      "prefixes")
    shared = prefixes.filter("n > 1")
    must_share = 1 + F.floor(_least_overlap(F.col("size")) * EXTRA_PERCENT / 100)  # with any similar set
    homes = shared.groupBy("doc_id").agg(F.min(F.xxhash64("gram")).alias("home"), F.count(F.lit(1)).alias("shared"),
                                         F.max("size").alias("size")).filter(F.col("shared") >= must_share)
    sets = staged(docs.join(homes, "doc_id").select("doc_id", "home", _packed_shingles("text").alias("grams")), "shingle-sets")
    near = sets.repartitionByRange("home", "doc_id").sortWithinPartitions("home", "doc_id")
    found = connected_components(near.select("doc_id", "grams").mapInPandas(_multiply_blocks, "a long, b long"))

    names = sets.select("doc_id").distinct().join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = staged(_mixed_prefixes(shared.select("gram", "doc_id", "size").join(names, "doc_id")), "mixed-prefixes")
    pairs = staged(_pairs_in_small_groups(mixed), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    grams = staged(sets.join(ids, "doc_id").select("doc_id", "grams"), "compared-sets")
    checked = pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b").withColumn(
        "overlap", _overlap("grams_a", "grams_b"))
    size = (F.length("grams_a") + F.length("grams_b")) / 8
    more = checked.filter(100 * F.col("overlap") >= PERCENT * (size - F.col("overlap"))).select("a", "b")
    found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more).unionByName(
        _links_in_large_groups(mixed, sets)))

    sizes = prefixes.filter("rank = 0").groupBy("doc_id").agg(F.max("size").cast("long").alias("n_shingles"))
    return docs.select("doc_id").join(sizes, "doc_id", "left").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
