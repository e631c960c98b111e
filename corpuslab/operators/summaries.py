"""What articles of a cluster have in common: extractive summaries, and clusters for new articles.

Clusters and texts are compared as vectors of topic terms. A term weighs
``tf · log2(N / df)``, with ``N`` and ``df`` counted over the whole corpus; a
cluster's vector is the sum of its members' unit vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.functions.text import lowercase
from corpuslab.operators.joins import attach_groups
from corpuslab.operators.language import split_sentences
from corpuslab.operators.topics import bag_of_words, topic_token_arrays
from corpuslab.session import as_table

SCORE_DIGITS = 9


def term_rarity(bag: DataFrame, n_docs: int) -> DataFrame:
    """``term, idf``: log2 of the number of documents over those that hold the term."""
    return bag.groupBy("term").agg(F.log2(F.lit(float(n_docs)) / F.count(F.lit(1))).alias("idf"))


def cluster_vectors(members: DataFrame, weights: DataFrame) -> DataFrame:
    """``cluster_id, term, total, holders``: summed weights of the members' terms, and how many members hold them."""
    held = members.select("cluster_id", "doc_id").join(weights, "doc_id")
    return held.groupBy("cluster_id", "term").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("holders"))


def _norm(x: Column) -> Column:
    return F.sqrt(F.sum(x * x))


def summarize(members: DataFrame, articles: DataFrame, stop: DataFrame, weights: DataFrame, rarity: DataFrame,
              n: int = 5) -> DataFrame:
    """The ``n`` sentences of each cluster closest to its vector: ``cluster_id, rank, doc_id, sent_idx, sentence, score``.

    ``score`` is the cosine of both vectors. Sentences equal in lower case count
    once per cluster, as the one with the smallest ``(doc_id, sent_idx)``, which
    also decides ties. Sentences without a weighty term are left out.
    """
    texts = members.select("cluster_id", "doc_id").join(articles.select("doc_id", "text"), "doc_id")
    sentences = split_sentences(texts.withColumn("doc_id", F.struct("cluster_id", "doc_id"))).select("doc_id.*", "sent_idx", "sentence")
    first = as_table(sentences.groupBy("cluster_id", F.sha2(lowercase("sentence"), 256).alias("same")).agg(
        F.min(F.struct("doc_id", "sent_idx", "sentence")).alias("s")).select("cluster_id", "s.*"), "sentences")
    key = F.struct("cluster_id", "doc_id", "sent_idx")
    terms = as_table(bag_of_words(topic_token_arrays(first.select(key.alias("doc_id"), F.col("sentence").alias("text")), stop))
                     .select("doc_id.*", "term", "n"), "sentence-terms")
    vectors = as_table(cluster_vectors(members, weights).join(rarity, "term"), "cluster-vectors")
    sizes = vectors.groupBy("cluster_id").agg(_norm(F.col("total")).alias("size"))
    weighed = attach_groups(terms, vectors, ["cluster_id", "term"], "holders", terms.count())
    own = F.col("n") * F.col("idf")
    scored = weighed.groupBy("cluster_id", "doc_id", "sent_idx").agg(F.sum(own * F.col("total")).alias("dot"), _norm(own).alias("own"))
    ranked = scored.join(sizes, "cluster_id").filter("own > 0").select(
        "cluster_id", "doc_id", "sent_idx", F.round(F.col("dot") / F.col("own") / F.col("size"), SCORE_DIGITS).alias("score"))
    best = Window.partitionBy("cluster_id").orderBy(F.desc("score"), "doc_id", "sent_idx")
    top = ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    return top.join(first, ["cluster_id", "doc_id", "sent_idx"]).select("cluster_id", "rank", "doc_id", "sent_idx", "sentence", "score")


def assign(new: DataFrame, members: DataFrame, stop: DataFrame, weights: DataFrame, rarity: DataFrame) -> DataFrame:
    """The cluster closest to each new document, by cosine: ``doc_id, cluster_id, score``.

    ``new`` has ``doc_id`` (of any type) and ``text``. Terms that the corpus
    lacks are left out. Ties go to the smallest cluster id; a document that
    shares no weighty term with any cluster gets null and 0. Documents don't
    depend on each other.
    """
    vectors = as_table(cluster_vectors(members, weights), "cluster-vectors")
    sizes = vectors.groupBy("cluster_id").agg(_norm(F.col("total")).alias("size"))
    unit = vectors.join(sizes, "cluster_id").groupBy("term").agg(
        F.collect_list(F.struct("cluster_id", (F.col("total") / F.col("size")).alias("share"))).alias("shares"))
    terms = as_table(bag_of_words(topic_token_arrays(new.select("doc_id", "text"), stop)), "new-terms")
    held = terms.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    known = held.join(rarity, "term").join(unit, "term", "left")
    weighed = attach_groups(terms, known, "term", "holders", terms.count()).withColumn("own", F.col("n") * F.col("idf"))
    norms = weighed.groupBy("doc_id").agg(_norm(F.col("own")).alias("norm"))
    dots = weighed.select("doc_id", "own", F.inline("shares")).groupBy("doc_id", "cluster_id").agg(
        F.sum(F.col("own") * F.col("share")).alias("dot"))
    score = F.round(F.col("dot") / F.col("norm"), SCORE_DIGITS)
    best = dots.join(norms, "doc_id").filter("norm > 0").withColumn("score", score).filter("score > 0").groupBy("doc_id").agg(
        F.max(F.struct("score", (-F.col("cluster_id")).alias("c"))).alias("b"))
    return new.select("doc_id").join(best, "doc_id", "left").select(
        "doc_id", (-F.col("b.c")).alias("cluster_id"), F.coalesce("b.score", F.lit(0.0)).alias("score"))
