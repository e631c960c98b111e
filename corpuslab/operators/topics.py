"""Topic-model inputs: stemmed topic tokens, bag of words, vocabulary and TF-IDF.

Topic tokens of a document: lowercase, tokenize, replace a–z words by their
Porter stem, then drop stemmed stop terms and tokens under three characters.
All per-document work happens inside the document's row; the only shuffles
are the per-term document frequencies and the per-document normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.functions.arrays import inline_rows, posexplode_rows
from corpuslab.functions.porter import stem, stem_arrays_udf
from corpuslab.functions.text import lowercase, tokens, with_term_counts
from corpuslab.operators.frequencies import collect_stop_set
from corpuslab.operators.joins import attach_groups
from corpuslab.operators.ordering import with_positions
from corpuslab.session import cut_lineage

MIN_TERM_LENGTH = 3


def topic_token_arrays(docs: DataFrame, stop: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document, ``terms``: the ordered topic tokens (array).

    A stem is never longer than its word, so short tokens and stop terms are
    dropped before stemming, too: about half of a text never reaches Python.
    """
    stop_terms = collect_stop_set(stop)
    stop_stems = sorted({stem(t) for t in stop_terms})

    def kept(words: str, dropped: list[str]) -> Column:
        return F.filter(words, lambda t: (F.length(t) >= MIN_TERM_LENGTH) & ~t.isin(dropped))

    raw = docs.select("doc_id", *keep, tokens(lowercase("text")).alias("__toks"))
    known = raw.select("doc_id", *keep, kept("__toks", stop_terms).alias("__words"))
    stemmed = known.select("doc_id", *keep, stem_arrays_udf("__words").alias("__stems"))
    return stemmed.select("doc_id", *keep, kept("__stems", stop_stems).alias("terms"))


def topic_tokens(arrays: DataFrame) -> DataFrame:
    """One row per kept token: ``doc_id, pos, term`` (pos among kept tokens)."""
    return posexplode_rows(arrays, "terms", ("doc_id",), "pos", "term").select(
        "doc_id", F.col("pos").cast("int"), "term")


def bag_of_words(arrays: DataFrame) -> DataFrame:
    """One row per (doc_id, term) present: ``n`` occurrences (counted in-row)."""
    counted = with_term_counts(arrays, "terms", "counts")
    return inline_rows(counted, "counts", ("doc_id",))


def vocabulary(bag: DataFrame) -> DataFrame:
    """Distinct terms with ``df`` (documents), ``cf`` (occurrences) and a dense ``term_id``."""
    stats = bag.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("n").alias("cf"))
    ids = with_positions(stats, [], ["term"], out="term_id")
    return ids.select(F.col("term_id").cast("int"), "term", "df", "cf")


def corpus_stopwords(vocab: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Terms whose document frequency is strictly above ``ratio`` × the largest one."""
    top = vocab.agg(F.max("df")).first()[0] or 0
    return vocab.filter(F.col("df") > F.lit(ratio * top)).select("term", "df")


def tfidf(bag: DataFrame, n_docs: int) -> DataFrame:
    """``weight = n · log2(N / df)``, scaled to unit L2 length per document; zeros dropped."""
    bag = cut_lineage(bag)  # used twice: documents are tokenized and stemmed once
    df_ = bag.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    raw = (attach_groups(bag, df_, "term", "__df", bag.count())
           .withColumn("weight", F.col("n") * F.log2(F.lit(float(n_docs)) / F.col("__df")))
           .filter(F.col("weight") != 0))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("doc_id")))
    return raw.select("doc_id", "term", (F.col("weight") / norm).alias("weight"))
