"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics of a
text. Ridge regression on them is fitted from normal equations that every
partition sums on its own, and isotonic regression turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import labelled_sample, staged

MAX_LABELS = 30_000
N_FEATURES = 256
PARTS = 16

_BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b";:'\"?-()", b"!", b"|", b"@/\\_=<>{}[]",
                 b"#$%&*+~^`", bytes(range(0x80, 0x100))]
_CLASS_OF_BYTE = np.zeros((256, len(_BYTE_CLASSES)))
for _i, _bytes in enumerate(_BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_bytes), _i] = 1


def statistics(text: str) -> np.ndarray:
    """Shares of byte classes, length, word length and how much words, word pairs and lines repeat."""
    data = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    words, lines = text.split(), text.split("\n")
    size, n = max(1, len(data)), max(1, len(words))
    shares = np.bincount(data, minlength=256) @ _CLASS_OF_BYTE / size
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    return np.array([*np.sqrt(shares), np.log1p(size), np.log1p(n), np.log1p(size / n), len(set(words)) / n, pairs,
                     len(set(lines)) / len(lines)])


def rising_fit(scores: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest values to ``targets`` that never fall as ``scores``, sorted, rise."""
    blocks: list[list[float]] = []
    for target, weight in zip(targets, weights):
        blocks.append([target, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, more, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * more) / (last[1] + more)
            last[1] += more
            last[2] += n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def predict(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)

    def score(self, text: Column) -> Column:
        """Probability of good quality, 0 to 1; null counts as the empty text."""

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.predict(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

        return run(F.coalesce(text, F.lit("")))


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, n_features: int = N_FEATURES,
        ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learns from ``labels`` (``doc_id``, ``label`` 1 for good texts) and the texts of ``docs``.

    At most about ``max_labels`` labelled rows are used. Without any, every
    text scores 0.5.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    rows = staged(labelled_sample(docs, labels, max_labels).select(measure("text").alias("stats"), "label"), "statistics")
    d = len(statistics(""))
    moments = rows.select(*[F.avg(F.col("stats")[i]) for i in range(d)], *[F.stddev_pop(F.col("stats")[i]) for i in range(d)],
                          F.count(F.lit(1))).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array([x or 0.0 for x in moments[:d]]), np.array([max(x or 0.0, 1e-3) for x in moments[d:2 * d]]),
        rng.normal(0, 1 / np.sqrt(d), (d, n_features)), rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
        np.array([0.0]), np.array([0.5]))
    if not moments[2 * d]:
        return model

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["stats"]))
                sums += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    parts = rows.repartition(PARTS).mapInPandas(add_up, "sums binary").collect()  # PARTS small matrices
    sums = sum(np.frombuffer(part["sums"]) for part in parts).reshape(n_features + 1, n_features + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * np.eye(n_features + 1), sums[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(stats)) @ model.weights if len(stats) else [], dtype=float)

    bins = rows.select(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("stats"))), 3).alias("raw"), "label").groupBy(
        "raw").agg(F.avg("label"), F.count(F.lit(1))).orderBy("raw").collect()  # at most 3,001 bins
    x, y, n = np.array(bins, dtype=float).T
    model.raw, model.calibrated = x, np.clip(rising_fit(x, y, n), 0, 1)
    return model
