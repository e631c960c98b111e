"""Word-counting jobs over the article corpus.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. The ``*_SQL`` constants restate the
result in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.stoplist import WORD_LISTS, build_stoplist
from corpuslab.operators import frequencies as fq
from corpuslab.plans.sqltext import lower_sql, stoplist_sql, tokens_sql
from corpuslab.sources.tables import read_table, spread


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "articles"), "doc_id")


def _stop(spark: SparkSession, data_dir: str, lists=WORD_LISTS) -> DataFrame:
    return build_stoplist(read_table(spark, data_dir, "stop_terms"), lists)


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus totals of terms seen at least six times within a document.

    Text is lowercased and tokenized; stop terms (english, punctuation and
    custom lists) are dropped. Columns ``term, n``.
    """
    return fq.frequent_terms(_articles(spark, data_dir).select("doc_id", "text"),
                             _stop(spark, data_dir), min_count=6)


def build_stoplist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-counting stop list: english, punctuation and custom terms."""
    return _stop(spark, data_dir)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered word and punctuation tokens per article, case kept: ``doc_id, pos, token``."""
    return fq.tokenize(_articles(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", F.col("pos").cast("int"), "token")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens whose lowercase form is not a stop term, keeping case and position."""
    toks = tokenize_text(spark, data_dir)
    return fq.remove_stopwords(toks, _stop(spark, data_dir)).select("doc_id", "pos", "token")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency per article over lowercased tokens: ``doc_id, term, n``."""
    return fq.term_counts(_articles(spark, data_dir).select("doc_id", "text"))


def repeated_terms_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, non-stop terms seen at least six times: ``doc_id, term, n``."""
    return fq.repeated_terms(_articles(spark, data_dir).select("doc_id", "text"),
                             _stop(spark, data_dir), min_count=6)


def collection_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent-word totals for the big and small collections and their sum."""
    return fq.collection_term_counts(
        _articles(spark, data_dir).select("doc_id", "collection", "text"),
        _stop(spark, data_dir), min_count=6)


def most_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent non-stop terms of each article: ``doc_id, rank, term, n``."""
    return fq.most_common(_articles(spark, data_dir).select("doc_id", "text"),
                          _stop(spark, data_dir), n=10)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms holding at least 0.1% of all non-stop tokens, with their counts."""
    return fq.approx_heavy_terms(_articles(spark, data_dir).select("doc_id", "text"),
                                 _stop(spark, data_dir), share=0.001)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size (non-stop terms) of each collection."""
    return fq.approx_distinct_terms(
        _articles(spark, data_dir).select("doc_id", "collection", "text"),
        _stop(spark, data_dir))


def lowercase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with URL, title and text lowercased (full Unicode)."""
    return fq.lowercase_records(_articles(spark, data_dir))


_WORD_STOP = stoplist_sql(WORD_LISTS)
_LOWER_TOKENS = tokens_sql(lower_sql("text"))

FREQUENT_WORDS_SQL = f"""
WITH stop AS ({_WORD_STOP}),
toks AS (SELECT doc_id, unnest({_LOWER_TOKENS}) AS term FROM articles),
per_doc AS (
  SELECT doc_id, term, count(*) AS n FROM toks
  WHERE term NOT IN (SELECT term FROM stop)
  GROUP BY doc_id, term HAVING count(*) >= 6)
SELECT term, CAST(sum(n) AS BIGINT) AS n FROM per_doc GROUP BY term
"""

STOPLIST_SQL = _WORD_STOP

TOKENS_SQL = f"""
WITH t AS (SELECT doc_id, {tokens_sql('text')} AS toks FROM articles)
SELECT doc_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

NONSTOP_TOKENS_SQL = f"""
WITH stop AS ({_WORD_STOP}),
t AS (SELECT doc_id, {tokens_sql('text')} AS toks FROM articles),
u AS (SELECT doc_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT doc_id, pos, token FROM u WHERE {lower_sql('token')} NOT IN (SELECT term FROM stop)
"""

TERM_COUNTS_SQL = f"""
WITH toks AS (SELECT doc_id, unnest({_LOWER_TOKENS}) AS term FROM articles)
SELECT doc_id, term, count(*) AS n FROM toks GROUP BY doc_id, term
"""

REPEATED_TERMS_SQL = f"""
WITH stop AS ({_WORD_STOP}),
toks AS (SELECT doc_id, unnest({_LOWER_TOKENS}) AS term FROM articles)
SELECT doc_id, term, count(*) AS n FROM toks
WHERE term NOT IN (SELECT term FROM stop)
GROUP BY doc_id, term HAVING count(*) >= 6
"""

COLLECTION_TERM_COUNTS_SQL = f"""
WITH stop AS ({_WORD_STOP}),
toks AS (SELECT doc_id, collection, unnest({_LOWER_TOKENS}) AS term FROM articles),
per_doc AS (
  SELECT doc_id, collection, term, count(*) AS n FROM toks
  WHERE term NOT IN (SELECT term FROM stop)
  GROUP BY doc_id, collection, term HAVING count(*) >= 6)
SELECT term,
  CAST(coalesce(sum(n) FILTER (WHERE collection = 'big'), 0) AS BIGINT) AS n_big,
  CAST(coalesce(sum(n) FILTER (WHERE collection = 'small'), 0) AS BIGINT) AS n_small,
  CAST(coalesce(sum(n) FILTER (WHERE collection = 'big'), 0)
     + coalesce(sum(n) FILTER (WHERE collection = 'small'), 0) AS BIGINT) AS n
FROM per_doc GROUP BY term
HAVING coalesce(sum(n) FILTER (WHERE collection = 'big'), 0)
     + coalesce(sum(n) FILTER (WHERE collection = 'small'), 0) > 0
"""

MOST_COMMON_TERMS_SQL = f"""
WITH stop AS ({_WORD_STOP}),
toks AS (SELECT doc_id, unnest({_LOWER_TOKENS}) AS term FROM articles),
c AS (SELECT doc_id, term, count(*) AS n FROM toks
      WHERE term NOT IN (SELECT term FROM stop) GROUP BY doc_id, term),
r AS (SELECT doc_id, term, n,
        row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, term COLLATE "C") AS rank FROM c)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, n FROM r WHERE rank <= 10
"""

LOWERCASE_RECORDS_SQL = f"""
SELECT doc_id, collection, {lower_sql('original_url')} AS original_url,
       {lower_sql('title')} AS title, {lower_sql('text')} AS text
FROM articles
"""
