"""Topic jobs: stems, topic tokens, vocabulary, TF-IDF and latent semantic analysis.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The fitted
topic model of a data folder is computed once per session and reused by the
jobs that report on it (its factors live in the shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.arrays import explode_rows
from corpuslab.functions.porter import stem_udf
from corpuslab.functions.stoplist import TOPIC_LISTS, build_stoplist
from corpuslab.functions.text import lowercase, tokens
from corpuslab.operators import lsa
from corpuslab.operators import topic_summary as ts
from corpuslab.operators import topics as tp
from corpuslab.session import cut_lineage
from corpuslab.sources.tables import data_version, read_table, spread

K_MAX = 200
COHERENCE_TOP_N = 20
TOP_TERMS_N = 5
TOP_DOCS_N = 10

_FITTED: dict[tuple, tuple] = {}


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "articles"), "doc_id")


def _arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = build_stoplist(read_table(spark, data_dir, "stop_terms"), TOPIC_LISTS)
    return tp.topic_token_arrays(_articles(spark, data_dir).select("doc_id", "text"), stop)


def stem_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stems of the distinct lowercase a–z words of the corpus."""
    words = (explode_rows(_articles(spark, data_dir), tokens(lowercase("text")), (), "term")
             .filter(F.col("term").rlike("^[a-z]+$")).distinct())
    return words.select("term", stem_udf("term").alias("stem"))


def topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed, stopword-free tokens per article with their position among kept tokens."""
    return tp.topic_tokens(_arrays(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per article over topic tokens: ``doc_id, term, n``."""
    return tp.bag_of_words(_arrays(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topic terms with dense ids, document and collection frequency."""
    return tp.vocabulary(tp.bag_of_words(_arrays(spark, data_dir)))


def corpus_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic terms whose document frequency exceeds half of the largest one."""
    bag = tp.bag_of_words(_arrays(spark, data_dir))
    stats = bag.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tp.corpus_stopwords(stats)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights (``tf · log2(N/df)``) per article and topic term."""
    articles = _articles(spark, data_dir)
    n_docs = articles.count()
    return tp.tfidf(tp.bag_of_words(_arrays(spark, data_dir)), n_docs)


def fitted(spark: SparkSession, data_dir: str):
    """``(weights, n_docs, model)`` for a data folder, fitted once per session and state of its tables."""
    key = (id(spark), spark.sparkContext.applicationId, data_version(spark, data_dir, "articles", "stop_terms"))
    if key not in _FITTED:
        n_docs = _articles(spark, data_dir).count()
        weights = cut_lineage(tfidf_weights(spark, data_dir))
        model = lsa.fit_lsa(weights, k_max=K_MAX)
        _FITTED[key] = (weights, n_docs, model)
    return _FITTED[key]


def fit_lsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values of the TF-IDF matrix, largest first: ``topic, sigma``."""
    _, _, model = fitted(spark, data_dir)
    return lsa.topic_spectrum(model, spark).select("topic", "sigma")


def topic_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular value and share of squared singular value per retained topic."""
    _, _, model = fitted(spark, data_dir)
    return lsa.topic_spectrum(model, spark)


def _chosen_k(model: lsa.LsaModel) -> int:
    total = sum(s * s for s in model.sigma) or 1.0
    return lsa.choose_topic_count([s * s / total for s in model.sigma])


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of topics to keep: first topic whose energy share is at most 0.5%."""
    _, _, model = fitted(spark, data_dir)
    return spark.createDataFrame([(_chosen_k(model),)], "k int")


def topic_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed unit loadings of each topic's terms: ``topic, term, loading``."""
    _, _, model = fitted(spark, data_dir)
    return lsa.loadings_long(model)


def project_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic scores per article: TF-IDF vector projected on each topic's term vector."""
    weights, _, model = fitted(spark, data_dir)
    return lsa.project(weights, model)


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """UMass coherence of each topic's twenty leading terms."""
    weights, n_docs, model = fitted(spark, data_dir)
    return ts.umass_coherence(model, weights, n_docs, COHERENCE_TOP_N)


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five terms of largest absolute loading in each of the chosen topics."""
    _, _, model = fitted(spark, data_dir)
    return ts.top_terms(model, TOP_TERMS_N, _chosen_k(model))


def topic_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased titles of the ten highest-|score| articles of each chosen topic."""
    weights, _, model = fitted(spark, data_dir)
    k = _chosen_k(model)
    return ts.top_documents(lsa.project(weights, model.leading(k)), _articles(spark, data_dir), k, TOP_DOCS_N)


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic report as rows ``section, topic, rank, label, value, doc_id``.

    Sections: ``energy`` (sigma share per topic), ``chosen`` (topic count),
    ``coherence`` per topic, ``term`` (five top terms of chosen topics, value =
    loading) and ``document`` (ten top titles of chosen topics, with ``doc_id``).
    """
    weights, n_docs, model = fitted(spark, data_dir)
    k = _chosen_k(model)
    energy = lsa.topic_spectrum(model, spark).select(
        F.lit("energy").alias("section"), "topic", F.lit(None).cast("int").alias("rank"),
        F.format_number("sigma", 6).alias("label"), F.col("share").alias("value"))
    chosen = spark.createDataFrame([("chosen", None, None, "k", float(k))],
                                   "section string, topic int, rank int, label string, value double")
    coh = ts.umass_coherence(model, weights, n_docs, COHERENCE_TOP_N).select(
        F.lit("coherence").alias("section"), F.col("topic").cast("int"),
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("label"),
        F.col("coherence").alias("value"))
    terms = ts.top_terms(model, TOP_TERMS_N, k).select(
        F.lit("term").alias("section"), "topic", "rank", F.col("term").alias("label"),
        F.col("loading").alias("value"))
    docs = ts.top_documents(lsa.project(weights, model.leading(k)), _articles(spark, data_dir), k, TOP_DOCS_N).select(
        F.lit("document").alias("section"), "topic", "rank", F.col("title").alias("label"),
        F.lit(None).cast("double").alias("value"), "doc_id")
    return energy.unionByName(chosen).unionByName(coh).unionByName(terms).unionByName(docs, allowMissingColumns=True)
