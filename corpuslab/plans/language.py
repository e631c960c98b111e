"""Sentence, part-of-speech and word-sense jobs over the article corpus.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.stoplist import WORD_LISTS, build_stoplist
from corpuslab.operators import frequencies as fq
from corpuslab.operators import language as lg
from corpuslab.plans.sqltext import lower_sql, stoplist_sql, tokens_sql
from corpuslab.sources.tables import read_table, spread


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "articles"), "doc_id").select("doc_id", "text")


def _stop_list(spark: SparkSession, data_dir: str) -> list[str]:
    return fq.collect_stop_set(build_stoplist(read_table(spark, data_dir, "stop_terms"), WORD_LISTS))


def _tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = fq.tokenize(_articles(spark, data_dir))
    return lg.with_tags(toks, read_table(spark, data_dir, "pos_lexicon"))


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sentences per article: ``doc_id, sent_idx, sentence``."""
    return lg.split_sentences(_articles(spark, data_dir))


def tag_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon part-of-speech tag of every token: ``doc_id, pos, token, tag``."""
    return _tagged_tokens(spark, data_dir).select("doc_id", F.col("pos").cast("int"), "token", "tag")


def tag_pos_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that also follow from the form of unknown words and from neighbouring tags: ``doc_id, sent_idx, pos, token, tag``."""
    return lg.context_tags(split_sentences(spark, data_dir), read_table(spark, data_dir, "pos_lexicon"))


def sense_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token's tag and word-sense class (n, a, v, r or '')."""
    return _tagged_tokens(spark, data_dir).select(
        "doc_id", F.col("pos").cast("int"), "token", "tag", lg.sense_class(F.col("tag")).alias("wn_pos"))


def pos_subset_counts(spark: SparkSession, data_dir: str, prefix: str = "NN") -> DataFrame:
    """Corpus counts of words tagged with ``prefix``, stop and short words removed."""
    counts = lg.pos_counts(_tagged_tokens(spark, data_dir), _stop_list(spark, data_dir),
                           {"subset": prefix})
    return counts.select("term", "n")


def pos_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of nouns, verbs, adjectives and adverbs (case kept): ``class, term, n``."""
    return lg.pos_counts(_tagged_tokens(spark, data_dir), _stop_list(spark, data_dir))


def _chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = _stop_list(spark, data_dir)
    sentences = lg.split_sentences(_articles(spark, data_dir))
    senses = read_table(spark, data_dir, "sense_inventory")
    toks = lg.sentence_tokens(sentences, stop, lg.gloss_words(senses))
    tagged = lg.with_tags(toks, read_table(spark, data_dir, "pos_lexicon"))
    return lg.choose_senses(tagged, senses, stop)


def disambiguate_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen sense of every non-stop token: ``doc_id, sent_idx, pos, token, sense_id``."""
    return _chosen(spark, data_dir).select(
        "doc_id", F.col("sent_idx").cast("int"), F.col("pos").cast("int"), "token", "sense_id")


def sense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each sense was chosen over the corpus: ``sense_id, n``."""
    return (_chosen(spark, data_dir).filter(F.col("sense_id").isNotNull())
            .groupBy("sense_id").agg(F.count(F.lit(1)).alias("n")))


def top_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty most chosen senses with their lemma names."""
    return lg.top_senses(_chosen(spark, data_dir), read_table(spark, data_dir, "sense_inventory"), 30)


_BEST_TAGS_SQL = """
best AS (SELECT word, arg_min(tag, (-f, tag)) AS tag FROM
           (SELECT word, tag, sum(freq) AS f FROM pos_lexicon GROUP BY word, tag) GROUP BY word)"""

_TAGGED_SQL = f"""
t AS (SELECT doc_id, {tokens_sql('text')} AS toks FROM articles),
u AS (SELECT doc_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM t),
{_BEST_TAGS_SQL},
tagged AS (SELECT u.doc_id, u.pos, u.token, coalesce(b1.tag, b2.tag, 'NN') AS tag
           FROM u LEFT JOIN best b1 ON b1.word = u.token
                  LEFT JOIN best b2 ON b2.word = {lower_sql('u.token')})"""

TAG_POS_SQL = f"WITH {_TAGGED_SQL} SELECT doc_id, pos, token, tag FROM tagged"

SENSE_POS_SQL = f"""WITH {_TAGGED_SQL}
SELECT doc_id, pos, token, tag,
  CASE substr(tag, 1, 2) WHEN 'NN' THEN 'n' WHEN 'JJ' THEN 'a' WHEN 'VB' THEN 'v'
                         WHEN 'RB' THEN 'r' ELSE '' END AS wn_pos
FROM tagged"""

POS_SUBSET_COUNTS_SQL = f"""WITH stop AS ({stoplist_sql(WORD_LISTS)}), {_TAGGED_SQL}
SELECT token AS term, count(*) AS n FROM tagged
WHERE length(token) >= 3 AND {lower_sql('token')} NOT IN (SELECT term FROM stop)
  AND starts_with(tag, 'NN')
GROUP BY token"""
