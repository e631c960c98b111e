"""Word-frequency operators over a corpus of documents.

A document is a row with ``doc_id`` and ``text``. Per-document counting
happens inside each row (sort + run lengths), so the only shuffle of the
frequent-words job is the final sum by term, after the per-document count
threshold has already removed most pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.arrays import explode_rows, inline_rows, posexplode_rows
from corpuslab.functions.text import lowercase, tokens, with_term_counts
from corpuslab.session import bounded_broadcast


def collect_stop_set(stop: DataFrame) -> list[str]:
    """The stop terms as a Python list, for hashed ``isin`` tests inside rows.

    A stop list is a vocabulary of fixed size: it does not grow with the corpus.
    """
    return sorted(r["term"] for r in stop.select("term").collect())


def tokenize(docs: DataFrame, lower: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``doc_id, pos, token`` (``pos`` counts from 0)."""
    text = lowercase("text") if lower else F.col("text")
    return posexplode_rows(docs, tokens(text), ("doc_id", *keep), "pos", "token")


def remove_stopwords(toks: DataFrame, stop: DataFrame, column: str = "token") -> DataFrame:
    """Drops tokens whose lowercase form is a stop term; survivors keep case and position."""
    stop_b = bounded_broadcast(stop.select(F.col("term").alias("__stop")))
    return toks.join(stop_b, F.lower(F.col(column)) == F.col("__stop"), "left_anti")


def doc_term_counts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document, ``counts``: an array of ``(term, n)`` over lowercased tokens."""
    staged = docs.select("doc_id", *keep, tokens(lowercase("text")).alias("__tokens"))
    return with_term_counts(staged, "__tokens", "counts").drop("__tokens")


def term_counts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (doc_id, term): ``n`` = occurrences of the lowercased term."""
    return inline_rows(doc_term_counts(docs, keep), "counts", ("doc_id", *keep))


def nonstop_term_counts(docs: DataFrame, stop: DataFrame, min_count: int = 1,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document, ``counts`` restricted to non-stop terms seen at least ``min_count`` times.

    The stop test and the threshold run inside each row (a hashed set
    lookup), before anything is exploded or shuffled.
    """
    stop_list = collect_stop_set(stop)
    counted = doc_term_counts(docs, keep)
    return counted.select(
        "doc_id", *keep,
        F.filter("counts", lambda c: (c["n"] >= min_count) & ~c["term"].isin(stop_list))
        .alias("counts"))


def repeated_terms(docs: DataFrame, stop: DataFrame, min_count: int = 6,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document, non-stop terms seen at least ``min_count`` times: ``doc_id, term, n``."""
    return inline_rows(nonstop_term_counts(docs, stop, min_count, keep), "counts", ("doc_id", *keep))


def frequent_terms(docs: DataFrame, stop: DataFrame, min_count: int = 6) -> DataFrame:
    """Corpus totals of the per-document counts that reach ``min_count``: ``term, n``.

    The threshold applies per document, so totals are sums of counts that
    passed in each document, not raw corpus frequencies (``min_count=1``
    gives those).
    """
    return (repeated_terms(docs, stop, min_count)
            .groupBy("term").agg(F.sum("n").cast("long").alias("n")))


def collection_term_counts(docs: DataFrame, stop: DataFrame, min_count: int = 6,
                           collections: tuple[str, ...] = ("big", "small")) -> DataFrame:
    """Frequent-word totals per collection, merged by addition.

    One row per term: ``n_<collection>`` for each collection and ``n`` their sum.
    A single grouping pass produces every column (no union of separate jobs).
    """
    rows = repeated_terms(docs, stop, min_count, keep=("collection",))
    aggs = [F.sum(F.when(F.col("collection") == c, F.col("n")).otherwise(F.lit(0)))
            .cast("long").alias(f"n_{c}") for c in collections]
    merged = rows.groupBy("term").agg(*aggs)
    total = sum((F.col(f"n_{c}") for c in collections), F.lit(0)).cast("long")
    return merged.withColumn("n", total).filter(F.col("n") > 0)


def most_common(docs: DataFrame, stop: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-stop terms per document: ``doc_id, rank, term, n``.

    Ties are broken by term in code-point order. Each document's counts are
    filtered, sorted and cut inside its own row, so there is no shuffle.
    """
    counted = nonstop_term_counts(docs, stop)
    ranked = counted.select(
        "doc_id",
        F.slice(
            F.sort_array(F.transform(
                "counts",
                lambda c: F.struct((-c["n"]).alias("neg_n"), c["term"].alias("term"), c["n"].alias("n")))),
            1, n).alias("top"))
    return posexplode_rows(ranked, "top", ("doc_id",), "rank", "t").select(
        "doc_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("t.term").alias("term"),
        F.col("t.n").alias("n"))


def approx_heavy_terms(docs: DataFrame, stop: DataFrame, share: float = 0.001) -> DataFrame:
    """Terms whose corpus count is at least ``share`` of all non-stop tokens: ``term, n``.

    Counts are summed per term with map-side partial aggregation, so each
    returned estimate is the true count; only the scalar total reaches the
    driver to fix the cut-off.
    """
    rows = inline_rows(nonstop_term_counts(docs, stop), "counts")
    totals = rows.groupBy("term").agg(F.sum("n").alias("n"))
    grand = totals.agg(F.sum("n")).first()[0] or 0
    return (totals.filter(F.col("n") >= F.lit(share * grand))
            .select("term", F.col("n").cast("double").alias("n")))


def approx_distinct_terms(docs: DataFrame, stop: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct non-stop terms per collection (HyperLogLog++).

    Each task merges its terms into a small sketch per collection; only the
    sketches are shuffled.
    """
    rows = explode_rows(nonstop_term_counts(docs, stop, keep=("collection",)),
                        F.col("counts.term"), ("collection",), "term")
    return (rows.groupBy("collection")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms")))


def lowercase_records(docs: DataFrame, columns: tuple[str, ...] = ("original_url", "title", "text")) -> DataFrame:
    """Lowercases the given string columns (full Unicode); other columns are unchanged."""
    return docs.select(*[lowercase(c).alias(c) if c in columns else F.col(c) for c in docs.columns])
