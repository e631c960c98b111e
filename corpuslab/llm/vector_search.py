"""Exact top-k search by inner product over sparse integer rows.

Candidates are dealt to blocks. Within a block, postings list the candidates
of every term with their weights; each query adds its weighted postings, term
after term, to one array of scores and selects its best rows. The best of all
blocks are merged. Every candidate gets a score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of every query among ``rows``, ties to the smaller id."""
    ids = rows["id"].to_numpy("int64")
    sizes = rows["terms"].map(len).to_numpy()
    terms = np.concatenate([*rows["terms"], []]).astype("int64")
    weights = np.concatenate([*rows["weights"], []]).astype("int64")
    order = np.argsort(terms, kind="stable")
    owner, weights = np.repeat(np.arange(len(ids)), sizes)[order], weights[order]
    names, starts = np.unique(terms[order], return_index=True)
    postings = {t: slice(a, b) for t, a, b in zip(names.tolist(), starts, [*starts[1:], len(order)])}
    found = []
    for query, own_terms, own_weights in zip(queries["id"], queries["terms"], queries["weights"]):
        scores = np.zeros(len(ids), "int64")
        for term, weight in zip(own_terms.tolist(), own_weights.tolist()):
            posting = postings.get(term)
            if posting is None:
                continue
            if posting.stop - posting.start == len(ids):  # in every row, in order
                scores += weight * weights[posting]
            else:
                scores[owner[posting]] += weight * weights[posting]
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        others = others[np.lexsort((ids[others], -scores[others]))][:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others], "score": scores[others]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, block_rows: int = BLOCK_ROWS,
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of highest inner product with each query, the query's own id excepted.

    ``vectors`` has ``id`` (long), ``terms`` (array of distinct ints) and
    ``weights`` (array of longs, as long as ``terms``); ``is_query`` marks the
    queries. Rows with a null id, terms or weights take no part. A row without
    terms scores 0. Where rows repeat an id, each of them is a candidate, and
    each repeated query is answered once.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = vectors.select("id", "terms", "weights", is_query.alias("is_query")).dropna(subset=["id", "terms", "weights"])
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    row_blocks, query_blocks = -(-n_rows // block_rows) or 1, -(-n_queries // block_queries) or 1
    columns = ["row_block", "query_block", "id", "terms", "weights"]
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = rows.withColumn("row_block", own(row_blocks)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).select(columns)
    queries = rows.filter("is_query").dropDuplicates(["id"]).withColumn("query_block", own(query_blocks)).withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))).select(columns)

    def score(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(queries, rows, k)

    best = queries.groupBy("row_block", "query_block").cogroup(candidates.groupBy("row_block", "query_block")).applyInPandas(
        score, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embedding: Column, scale: int = 1024) -> Column:
    """Weights ``floor(scale * x)`` of a dense vector; null if it is null or holds a null, NaN or infinite component."""
    x = embedding.cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))
