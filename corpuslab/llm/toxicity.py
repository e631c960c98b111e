"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first four and five letters,
so that inflected forms share weights. Each term has a weight and a vector;
the product of two terms' vectors is the weight of their meeting in one text.
Terms are chosen by a chi-squared test against the labels. Training runs in
rounds: every part of the sample improves a copy of the model, and the copies
are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import labelled_sample, staged
from corpuslab.session import cut_lineage

MAX_LABELS = 20_000
MAX_TERMS = 20_000
BUCKETS = 1 << 24
PARTS = 8

_WORD = re.compile(r"[^\W\d_]+")


def buckets(word: str) -> tuple[int, ...]:
    return tuple({crc32(term.encode()) % BUCKETS for term in (word, word[:4] + "*", word[:5] + "**")})


class WordBuckets(dict):
    """Chosen terms of each word seen, as rows of the model; emptied at a million words to bound memory."""

    def __init__(self, rows: dict[int, int] | None):
        self.rows = rows

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 1_000_000:
            self.clear()
        found = buckets(word)
        if self.rows is not None:
            found = tuple(self.rows[b] for b in found if b in self.rows)
        self[word] = found
        return found

    def of(self, text: str) -> list[int]:
        return list(set(chain.from_iterable(map(self.__getitem__, set(_WORD.findall(text.lower()))))))


@dataclass
class FactorModel:
    """``table`` holds a row per term: its weight, then its vector."""

    rows: dict[int, int]
    table: np.ndarray
    bias: float

    def raw(self, terms: list[int]) -> float:
        own = self.table[terms]
        vectors = own[:, 1:]
        total = vectors.sum(0)
        return self.bias + own[:, 0].sum() + 0.5 * (total @ total - (vectors * vectors).sum())

    def predict(self, terms: list[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(terms), -30, 30))))

    def learn(self, rows: list[tuple[list[int], float]], rate: float, seed: int) -> None:
        """One pass of logistic regression with AdaGrad steps over ``rows`` in random order."""
        seen, seen_bias = np.full(self.table.shape, 1e-3), 1e-3
        for i in np.random.default_rng(seed).permutation(len(rows)):
            terms, label = rows[i]
            error = self.predict(terms) - label
            own = self.table[terms]
            slope = error * np.hstack([np.ones((len(terms), 1)), own[:, 1:].sum(0) - own[:, 1:]])
            seen[terms] += slope * slope
            self.table[terms] = own - rate * slope / np.sqrt(seen[terms])
            seen_bias += error * error
            self.bias -= rate * error / np.sqrt(seen_bias)

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, 0 to 1; null counts as the empty text."""

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            words = WordBuckets(self.rows)
            for texts in batches:
                yield pd.Series([self.predict(words.of(text)) for text in texts], dtype=float)

        return run(F.coalesce(text, F.lit("")))


def choose_terms(rows: DataFrame, n: int, positive: float, least: float = 30.0, min_docs: int = 5) -> list[int]:
    """Buckets whose texts' labels differ from the others' by a chi-squared value above ``least``."""
    seen = rows.select(F.explode_outer("terms").alias("term"), "label").dropna().groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))
    share = positive / n
    expected = F.col("n") * share
    chi = F.pow(F.col("hits") - expected, 2) / (expected * (1 - share) * (1 - F.col("n") / (n + 1)))
    chosen = seen.filter((F.col("n") >= min_docs) & (chi > least)).orderBy(F.desc(chi), "term").limit(MAX_TERMS)
    return [row["term"] for row in chosen.select("term").collect()]


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, factors: int = 4, rounds: int = 8,
        rate: float = 0.2, seed: int = 7) -> FactorModel:
    """Learns from ``labels`` (``doc_id``, ``label`` 1 for toxic texts) and the texts of ``docs``.

    At most about ``max_labels`` labelled rows are used. Where all labels agree
    or there is none, every text gets the same score.
    """

    @F.pandas_udf("array<int>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordBuckets(None)
        for texts in batches:
            yield pd.Series([words.of(text) for text in texts], dtype=object)

    rows = staged(labelled_sample(docs, labels, max_labels).select(terms("text").alias("terms"), "label"), "terms")
    n, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, n):
        return FactorModel({}, np.zeros((0, factors + 1)), 5.0 if positive else -5.0)
    names = {bucket: i for i, bucket in enumerate(choose_terms(rows, n, positive))}
    table = np.random.default_rng(seed).normal(0, 0.01, (len(names), factors + 1))
    table[:, 0] = 0
    model = FactorModel(names, table, float(np.log(positive / (n - positive))))

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"terms": [[names[t] for t in found if t in names] for found in batch["terms"]],
                                "label": batch["label"]})

    sample = cut_lineage(rows.mapInPandas(known, "terms array<int>, label double").repartition(PARTS))
    for i in range(rounds):
        def improve(batches: Iterator[pd.DataFrame], i: int = i) -> Iterator[pd.DataFrame]:
            own = [row for batch in batches for row in zip(batch["terms"], batch["label"])]
            copy = FactorModel(names, model.table.copy(), model.bias)
            copy.learn(own, rate, seed + i)
            yield pd.DataFrame({"n": [len(own)], "bias": [copy.bias], "table": [copy.table.tobytes()]})

        parts = sample.mapInPandas(improve, "n long, bias double, table binary").collect()  # PARTS models
        model = FactorModel(names, sum(p["n"] * np.frombuffer(p["table"]) for p in parts).reshape(table.shape) / n,
                            sum(p["n"] * p["bias"] for p in parts) / n)
    return model
