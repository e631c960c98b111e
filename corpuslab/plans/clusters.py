"""Jobs over saved clustering runs: memberships, bundles, reports and story exports.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also
write files (bundles, reports, story files, manifests, JSON exports) write
them to fresh folders from :func:`corpuslab.session.output_dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslab.functions.stoplist import TOPIC_LISTS, build_stoplist
from corpuslab.functions.text import lowercase
from corpuslab.operators import clusters as cl
from corpuslab.operators.summaries import assign, summarize, term_rarity
from corpuslab.operators.topics import tfidf
from corpuslab.plans import topics
from corpuslab.plans.sqltext import lower_sql
from corpuslab.session import as_table, output_dir
from corpuslab.sources import stories as sinks
from corpuslab.sources.jsonl import numbered_lines, parsed_articles, read_jsonl, write_jsonl
from corpuslab.sources.tables import read_table

MEMBER_COLS = ["weighting", "n_topics", "algorithm", "k", "cluster_id", "doc_id"]


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.memberships(read_table(spark, data_dir, "cluster_runs"))


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def flatten_cluster_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run parameter set, cluster and member document."""
    return _members(spark, data_dir).select(*MEMBER_COLS)


def select_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships of the two exported runs, matched as label sets."""
    return cl.select_runs(_members(spark, data_dir), cl.EXPORTED_RUNS).select(*MEMBER_COLS)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per cluster of every run, noise flag and non-noise clusters per run."""
    return cl.cluster_sizes(_members(spark, data_dir)).select(
        "weighting", "n_topics", "algorithm", "k", "cluster_id", "size", "noise", "kept_in_run")


def drop_noise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships of clusters with more than ten members."""
    return cl.drop_noise_clusters(_members(spark, data_dir)).select(*MEMBER_COLS)


def attach_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, URL and text of every member of the default story run."""
    run = cl.select_runs(_members(spark, data_dir), [cl.STORY_RUN])
    return cl.attach_documents(run, _articles(spark, data_dir)).select(
        "cluster_id", "doc_id", "original_url", "title", "text")


def _export_rows(spark: SparkSession, data_dir: str, runs) -> DataFrame:
    return cl.export_rows(cl.select_runs(_members(spark, data_dir), runs), _articles(spark, data_dir))


def cluster_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported run and non-noise cluster, aligned member text, URL and title lists.

    Also writes one JSON-lines dataset per run.
    """
    bundled = cl.bundles(_export_rows(spark, data_dir, cl.EXPORTED_RUNS))
    sinks.write_bundles(bundled, output_dir(spark, "bundles"))
    return bundled


def unbundle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of the exported bundles with its list position, which needs no bundle to be built."""
    rows = _export_rows(spark, data_dir, cl.EXPORTED_RUNS)
    return cl.story_rows(rows).select("run", F.col("cluster_id").alias("clusterid"), F.col("position").cast("int"), "text",
                                      F.col("url").alias("originalurl"), "title")


def headline_report(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded sample of up to 40 member headlines per non-noise cluster, for every run.

    Also writes a text report per run.
    """
    articles = _articles(spark, data_dir)
    members = cl.drop_noise_clusters(_members(spark, data_dir)).join(articles.select("doc_id"), "doc_id", "left_semi")
    picked = cl.headline_sample(members, n=40, seed=seed).select("run", "cluster_id", "doc_id")
    sample = as_table(picked.join(articles.select("doc_id", lowercase("title").alias("title")), "doc_id").select(
        "run", "cluster_id", "doc_id", "title"), "headline-sample")
    sinks.write_headline_reports(sample, output_dir(spark, "headlines"))
    return sample


def _stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.story_rows(_export_rows(spark, data_dir, [cl.STORY_RUN]))


def story_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Story records of the default run; writes story files and both manifests."""
    stories = as_table(_stories(spark, data_dir).select(
        "cluster_id", "position", "doc_id", "url", "story_name", "text"), "story-rows")
    target = out or output_dir(spark, "stories")
    sinks.write_story_files(cl.story_files(stories), target)
    sinks.write_manifests(stories, target)
    return stories


def story_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The story files an export leaves: one per hashed URL, last writer wins."""
    return cl.story_files(_stories(spark, data_dir))


def url_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the URL manifest: one lowercased URL per exported article."""
    rows = _export_rows(spark, data_dir, [cl.STORY_RUN])
    return rows.select(F.col("url").alias("line"))


def cluster_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the URL-to-cluster manifest: ``<url> <cluster_id>``."""
    rows = _export_rows(spark, data_dir, [cl.STORY_RUN])
    return rows.select(F.concat_ws(" ", "url", F.col("cluster_id").cast("string")).alias("line"))


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot data per run: first two topic scores per member, noise clusters labelled −1."""
    return cl.scatter_points(_members(spark, data_dir), read_table(spark, data_dir, "doc_topics"))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of articles, of topic vectors, and the topic-vector length."""
    docs = _articles(spark, data_dir).select(
        F.lit(1).alias("d"), F.lit(0).alias("v"), F.lit(None).cast("int").alias("t"))
    vecs = read_table(spark, data_dir, "doc_topics").select(
        F.lit(0).alias("d"), F.lit(1).alias("v"), F.size("scores").alias("t"))
    both = docs.unionByName(vecs)
    return both.agg(
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("n_vectors"),
        F.coalesce(F.max("t"), F.lit(0)).cast("int").alias("n_topics"))


LEGACY_SCHEMA = T.StructType([
    T.StructField("originalUrl", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])


def export_corpus_jsonl(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the corpus as JSON lines with keys ``originalUrl``, ``title``, ``text``.

    Refuses to write into an existing folder; returns the records read back.
    """
    target = out or output_dir(spark, "corpus-jsonl")
    legacy = _articles(spark, data_dir).select(
        F.col("original_url").alias("originalUrl"), "title", "text")
    write_jsonl(legacy, target, mode="errorifexists", keep_nulls=True)
    return read_jsonl(spark, target, LEGACY_SCHEMA)


def load_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed documents of a corpus kept as JSON-lines files; ids are line numbers in the whole collection.

    Lines that are neither blank nor a JSON object are written aside with their path and number.
    """
    parsed = numbered_lines(read_table(spark, data_dir, "corpus_files")).withColumn("article", parsed_articles("line"))
    unreadable = parsed.filter(~F.col("article.readable") & F.col("line").rlike(r"\S"))
    unreadable.select("path", "doc_id", "line").write.parquet(output_dir(spark, "unreadable-lines"))
    return parsed.filter("article.readable").select("collection", "doc_id", "article.original_url", "article.title", "article.text")


def cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms of highest mean TF-IDF weight in every saved cluster of more than ten members."""
    members = cl.drop_noise_clusters(as_table(_members(spark, data_dir), "memberships"))  # read four times
    return cl.keywords(members, _articles(spark, data_dir), topics.tfidf_weights(spark, data_dir))


def score_cluster_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of every saved run, to choose the run to export."""
    return cl.silhouettes(_members(spark, data_dir), read_table(spark, data_dir, "doc_topics"))


def _term_weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Topic stop list, TF-IDF weights and term rarity of the corpus, from one reading of its texts."""
    stop = build_stoplist(read_table(spark, data_dir, "stop_terms"), TOPIC_LISTS)
    bag = as_table(topics.bag_of_words(spark, data_dir), "bag-of-words")
    n_docs = _articles(spark, data_dir).count()
    return stop, tfidf(bag, n_docs), term_rarity(bag, n_docs)


def summarize_clusters(spark: SparkSession, data_dir: str, run: Sequence[str] = cl.STORY_RUN, n: int = 5) -> DataFrame:
    """The five sentences of every exported cluster that are closest to what its articles have in common."""
    members = cl.drop_noise_clusters(cl.select_runs(_members(spark, data_dir), [run]))
    return summarize(members, _articles(spark, data_dir), *_term_weights(spark, data_dir), n)


def assign_new_articles(spark: SparkSession, data_dir: str, run: Sequence[str] = cl.STORY_RUN) -> DataFrame:
    """The cluster of a saved run that each newly arrived article is closest to."""
    members = cl.drop_noise_clusters(cl.select_runs(_members(spark, data_dir), [run]))
    new = as_table(load_corpus_files(spark, data_dir).select(F.struct("collection", "doc_id").alias("doc_id"), "text"), "new-articles")
    return assign(new, members, *_term_weights(spark, data_dir)).select("doc_id.*", "cluster_id", "score")


# ---- reference SQL (DuckDB) -------------------------------------------------

_MEMBERS_SQL = """
m0 AS (SELECT array_to_string(run_path, '_') AS run, run_path[1] AS weighting,
         CAST(regexp_extract(run_path[2], '^(\\d+)-topics$', 1) AS INTEGER) AS n_topics,
         run_path[3] AS algorithm,
         CAST(regexp_extract(run_path[4], '^(\\d+)-clusters$', 1) AS INTEGER) AS k,
         list_sort(run_path) AS labels, cluster_id, unnest(members) AS doc_id
       FROM cluster_runs WHERE cluster_id IS NOT NULL AND len(members) > 0),
m AS (SELECT DISTINCT * FROM m0),
sz AS (SELECT run, cluster_id, count(*) AS size FROM m GROUP BY run, cluster_id),
big AS (SELECT m.* FROM m JOIN sz USING (run, cluster_id) WHERE sz.size > 10)
"""

_STORY_RUN_SQL = "labels = ['24-clusters', '40-topics', 'kmeans', 'reweighted']"
_EXPORTED_SQL = (_STORY_RUN_SQL + " OR labels = ['16-clusters', '40-topics', 'kmeans', 'original_weight']")

FLATTEN_CLUSTER_RUNS_SQL = f"WITH {_MEMBERS_SQL} SELECT weighting, n_topics, algorithm, k, cluster_id, doc_id FROM m"

SELECT_RUNS_SQL = f"""WITH {_MEMBERS_SQL}
SELECT weighting, n_topics, algorithm, k, cluster_id, doc_id FROM m WHERE {_EXPORTED_SQL}"""

CLUSTER_SIZES_SQL = f"""WITH {_MEMBERS_SQL},
s AS (SELECT run, weighting, n_topics, algorithm, k, cluster_id, count(*) AS size
      FROM m GROUP BY ALL)
SELECT weighting, n_topics, algorithm, k, cluster_id, size, size <= 10 AS noise,
       count(*) FILTER (WHERE size > 10) OVER (PARTITION BY run) AS kept_in_run
FROM s"""

DROP_NOISE_CLUSTERS_SQL = f"""WITH {_MEMBERS_SQL}
SELECT weighting, n_topics, algorithm, k, cluster_id, doc_id FROM big"""

ATTACH_DOCUMENTS_SQL = f"""WITH {_MEMBERS_SQL}
SELECT m.cluster_id, m.doc_id, a.original_url, a.title, a.text
FROM m JOIN articles a USING (doc_id) WHERE {_STORY_RUN_SQL}"""

_EXPORT_SQL = f"""
ex AS (SELECT big.run, big.labels, big.cluster_id, big.doc_id,
          {lower_sql('a.original_url')} AS url, {lower_sql('a.title')} AS title,
          coalesce({lower_sql('a.text')}, '') AS text
       FROM big JOIN articles a USING (doc_id))
"""

CLUSTER_BUNDLES_SQL = f"""WITH {_MEMBERS_SQL}, {_EXPORT_SQL}
SELECT run, cluster_id AS clusterid, list(text ORDER BY doc_id) AS text,
       list(url ORDER BY doc_id) AS originalurl, list(title ORDER BY doc_id) AS title
FROM ex WHERE {_EXPORTED_SQL} GROUP BY run, cluster_id"""

UNBUNDLE_CLUSTERS_SQL = f"""WITH {_MEMBERS_SQL}, {_EXPORT_SQL}
SELECT run, cluster_id AS clusterid,
       CAST(row_number() OVER (PARTITION BY run, cluster_id ORDER BY doc_id) - 1 AS INTEGER) AS position,
       text, url AS originalurl, title
FROM ex WHERE {_EXPORTED_SQL}"""

STORY_EXPORT_SQL = f"""WITH {_MEMBERS_SQL}, {_EXPORT_SQL}
SELECT cluster_id,
       CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY doc_id) - 1 AS BIGINT) AS position,
       doc_id, url, sha1(url) || '.story' AS story_name, text
FROM ex WHERE {_STORY_RUN_SQL}"""

STORY_FILES_SQL = f"""WITH {_MEMBERS_SQL}, {_EXPORT_SQL},
r AS (SELECT sha1(url) || '.story' AS story_name, url, text,
        row_number() OVER (PARTITION BY sha1(url) ORDER BY cluster_id DESC, doc_id DESC) AS rn
      FROM ex WHERE {_STORY_RUN_SQL})
SELECT story_name, url, text FROM r WHERE rn = 1"""

URL_MANIFEST_SQL = f"""WITH {_MEMBERS_SQL}, {_EXPORT_SQL}
SELECT url AS line FROM ex WHERE {_STORY_RUN_SQL}"""

CLUSTER_MANIFEST_SQL = f"""WITH {_MEMBERS_SQL}, {_EXPORT_SQL}
SELECT url || ' ' || CAST(cluster_id AS VARCHAR) AS line FROM ex WHERE {_STORY_RUN_SQL}"""

CLUSTER_SCATTER_SQL = f"""WITH {_MEMBERS_SQL}
SELECT m.run, m.doc_id, t.scores[1] AS x, t.scores[2] AS y,
       CAST(CASE WHEN sz.size > 10 THEN m.cluster_id ELSE -1 END AS INTEGER) AS label
FROM m JOIN sz USING (run, cluster_id) JOIN doc_topics t USING (doc_id)"""

CORPUS_STATS_SQL = """
SELECT (SELECT count(*) FROM articles) AS n_docs,
       (SELECT count(*) FROM doc_topics) AS n_vectors,
       CAST(coalesce((SELECT max(len(scores)) FROM doc_topics), 0) AS INTEGER) AS n_topics"""

EXPORT_CORPUS_JSONL_SQL = """SELECT original_url AS "originalUrl", title, text FROM articles"""
