"""Saved clustering runs: memberships, sizes, noise filtering, bundles and stories.

A run is named by its four labels ``[weighting, '<n>-topics', algorithm,
'<k>-clusters']``. Memberships are one row per (run, cluster, document);
every step below works on those rows and joins per-cluster tables (one row
per cluster) back by key; adaptive execution broadcasts them after measuring
their size. No step needs a whole cluster in one task except the bundle
format, which by definition holds a cluster in one record.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.functions.arrays import posexplode_rows
from corpuslab.functions.text import lowercase
from corpuslab.operators.ordering import with_positions
from corpuslab.operators.vectors import features, l2_norm, normalize
from corpuslab.session import as_table, bounded_broadcast
from corpuslab.sources.stories import story_name

RUN_COLS = ["weighting", "n_topics", "algorithm", "k"]
NOISE_THRESHOLD = 10
# The two runs exported as story bundles by default (label sets, any order).
EXPORTED_RUNS = (
    ("reweighted", "40-topics", "kmeans", "24-clusters"),
    ("original_weight", "40-topics", "kmeans", "16-clusters"),
)
STORY_RUN = ("reweighted", "40-topics", "kmeans", "24-clusters")


def memberships(cluster_runs: DataFrame) -> DataFrame:
    """One row per distinct (run, cluster_id, doc_id).

    Adds ``run`` (labels joined with ``_``) and the parsed run parameters.
    Rows without a cluster id or members are dropped, so empty runs vanish.
    """
    rp = F.col("run_path")
    rows = cluster_runs.filter(F.col("cluster_id").isNotNull() & (F.size("members") > 0))
    return rows.select(
        F.array_join(rp, "_").alias("run"),
        rp.getItem(0).alias("weighting"),
        F.regexp_extract(rp.getItem(1), r"^(\d+)-topics$", 1).try_cast("int").alias("n_topics"),
        rp.getItem(2).alias("algorithm"),
        F.regexp_extract(rp.getItem(3), r"^(\d+)-clusters$", 1).try_cast("int").alias("k"),
        F.array_sort(rp).alias("labels"),
        "cluster_id",
        F.explode("members").alias("doc_id"),
    ).distinct()


def select_runs(members: DataFrame, wanted: Iterable[Sequence[str]] = EXPORTED_RUNS) -> DataFrame:
    """Memberships of runs whose label set equals one of ``wanted`` (order ignored)."""
    sets = [sorted(w) for w in wanted]
    cond = F.lit(False)
    for labels in sets:
        cond = cond | (F.col("labels") == F.array(*[F.lit(x) for x in labels]))
    return members.filter(cond)


def cluster_sizes(members: DataFrame, noise: int = NOISE_THRESHOLD) -> DataFrame:
    """Per (run, cluster): ``size``, ``noise`` (size ≤ noise) and ``kept_in_run``."""
    sizes = members.groupBy("run", *RUN_COLS, "cluster_id").agg(
        F.count(F.lit(1)).alias("size"))
    per_run = sizes.groupBy("run").agg(
        F.count_if(F.col("size") > noise).alias("kept_in_run"))
    return (sizes.join(per_run, "run")
            .withColumn("noise", F.col("size") <= noise))


def drop_noise_clusters(members: DataFrame, noise: int = NOISE_THRESHOLD) -> DataFrame:
    """Memberships of clusters with more than ``noise`` members."""
    big = (cluster_sizes(members, noise).filter(~F.col("noise"))
           .select("run", "cluster_id"))
    return members.join(big, ["run", "cluster_id"], "left_semi")


def attach_documents(members: DataFrame, articles: DataFrame) -> DataFrame:
    """Members joined to their article (inner join): URL, title and text."""
    docs = articles.select("doc_id", "original_url", "title", "text")
    return members.join(docs, "doc_id")


def export_rows(members: DataFrame, articles: DataFrame, noise: int = NOISE_THRESHOLD) -> DataFrame:
    """Members of non-noise clusters with lowercased URL, title and text (``''`` for null text)."""
    kept = drop_noise_clusters(members, noise)
    joined = attach_documents(kept, articles)
    return joined.select(
        "run", *RUN_COLS, "cluster_id", "doc_id",
        lowercase("original_url").alias("url"),
        lowercase("title").alias("title"),
        F.coalesce(lowercase("text"), F.lit("")).alias("text"))


def bundles(rows: DataFrame, max_docs: int | None = None) -> DataFrame:
    """One record per (run, cluster): aligned ``text``, ``originalurl``, ``title`` lists by doc_id.

    The whole cluster becomes one record, as the bundle format requires. With
    ``max_docs``, records hold that many documents at most and have a ``part``
    from 0; joined in its order, they give the whole lists.
    """
    entry = F.struct("doc_id", "text", F.col("url").alias("originalurl"), "title")
    keys, part = ["run", "cluster_id"], []
    if max_docs:
        positions = with_positions(rows.select(*keys, "doc_id"), keys, ["doc_id"])
        rows = rows.join(positions, [*keys, "doc_id"]).withColumn("part", F.floor(F.col("position") / max_docs).cast("int"))
        part = ["part"]
    grouped = rows.groupBy(*keys, *part).agg(F.sort_array(F.collect_list(entry)).alias("e"))
    return grouped.select(
        "run", F.col("cluster_id").alias("clusterid"), *part,
        F.col("e.text").alias("text"), F.col("e.originalurl").alias("originalurl"),
        F.col("e.title").alias("title"))


def unbundle(bundled: DataFrame, list_cols: Sequence[str] = ("text", "originalurl", "title")) -> DataFrame:
    """One row per list position, scalar columns repeated; unequal list lengths raise an error."""
    cols = list(list_cols)
    sizes = [F.size(c) for c in cols]
    same = F.lit(True)
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    checked = bundled.withColumn(
        "__z", F.when(same, F.arrays_zip(*cols)).otherwise(
            F.raise_error(F.lit("bundle lists differ in length"))))
    scalars = [c for c in bundled.columns if c not in cols]
    out = posexplode_rows(checked, "__z", scalars, "position", "__e")
    return out.select(*scalars, F.col("position").cast("int"), *[F.col(f"__e.{c}").alias(c) for c in cols])


def story_rows(rows: DataFrame) -> DataFrame:
    """Story records: ``position`` (rank of doc_id in its cluster) and ``story_name``.

    ``story_name`` is the lowercase hex SHA-1 of the UTF-8 URL plus ``.story``.
    Positions are exact and computed on ids alone, without gathering a cluster
    in one task. A document is at most once in a cluster.
    """
    keys = ["run", "cluster_id", "doc_id"]
    positioned = rows.join(with_positions(rows.select(keys), ["run", "cluster_id"], ["doc_id"]), keys)
    return positioned.withColumn("story_name", story_name("url"))


def story_files(stories: DataFrame, *within: str) -> DataFrame:
    """One row per story name (and ``within``): URL and text of the member with the greatest (cluster_id, position)."""
    best = F.max_by(F.struct("url", "text"), F.struct("cluster_id", "position"))
    return stories.groupBy(*within, "story_name").agg(best.alias("b")).select(*within, "story_name", "b.url", "b.text")


def headline_sample(rows: DataFrame, n: int = 40, seed: int = 0) -> DataFrame:
    """Up to ``n`` members per cluster, chosen by a seeded hash (same seed, same picks).

    The rank filter is a per-group top-k, which Spark applies before the
    shuffle, so a huge cluster sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("run", "cluster_id").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    return rows.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n).drop("__r")


def scatter_points(members: DataFrame, topics: DataFrame, noise: int = NOISE_THRESHOLD) -> DataFrame:
    """Per (run, doc_id): the first two topic scores and the cluster label (−1 for noise)."""
    sizes = cluster_sizes(members, noise).select("run", "cluster_id", "noise")
    labelled = members.join(sizes, ["run", "cluster_id"])
    pts = labelled.join(topics.select("doc_id", "scores"), "doc_id")
    return pts.select(
        "run", "doc_id",
        F.try_element_at("scores", F.lit(1)).alias("x"),
        F.try_element_at("scores", F.lit(2)).alias("y"),
        F.when(F.col("noise"), F.lit(-1)).otherwise(F.col("cluster_id")).cast("int").alias("label"))


def keywords(members: DataFrame, articles: DataFrame, weights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` terms of highest mean weight per cluster: ``run, cluster_id, rank, term, score``.

    ``weights`` has ``doc_id, term, weight``. The mean is over the members that
    have an article, 0 where a term is absent; ties go to the smaller term.
    A document's terms meet all its clusters, of whatever run, at once.
    """
    known = members.select("run", "cluster_id", "doc_id").join(articles.select("doc_id"), "doc_id", "left_semi")
    sizes = as_table(known.groupBy("run", "cluster_id").agg(F.count(F.lit(1)).alias("size"))
                     .withColumn("cluster", F.monotonically_increasing_id()), "keyword-clusters")
    held = known.join(sizes, ["run", "cluster_id"]).groupBy("doc_id").agg(F.collect_list("cluster").alias("clusters"))
    sums = (weights.join(held, "doc_id").select("term", "weight", F.explode("clusters").alias("cluster"))
            .groupBy("cluster", "term").agg(F.sum("weight").alias("total")))
    scored = sums.join(sizes, "cluster").withColumn("score", F.round(F.col("total") / F.col("size"), 9))
    best = Window.partitionBy("run", "cluster_id").orderBy(F.desc("score"), "term")
    return scored.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select(
        "run", "cluster_id", "rank", "term", "score")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def silhouettes(members: DataFrame, topics: DataFrame) -> DataFrame:
    """Per run: clusters and members with a non-zero feature vector, and their mean silhouette by cosine distance.

    A member's mean distance to a cluster follows from the sum of the cluster's
    unit vectors, so no pairs of documents are compared. Only these sums, one
    vector per cluster, meet the members. With one cluster, the score is null.
    """
    known = members.filter(F.col("n_topics").isNotNull() & F.col("weighting").isin("reweighted", "original_weight"))
    kinds = [tuple(row) for row in known.select("weighting", "n_topics").distinct().collect()]
    if not kinds:
        return members.limit(0).select(*RUN_COLS, F.lit(0).alias("n_clusters"), F.lit(0).cast("long").alias("n_members"),
                                       F.lit(0.0).alias("silhouette"))
    vectors = reduce(DataFrame.unionByName, [
        features(topics, n, weighting).filter(l2_norm(F.col("vec")) > 0).select(
            F.lit(weighting).alias("weighting"), F.lit(n).alias("n_topics"), "doc_id", normalize(F.col("vec")).alias("vec"))
        for weighting, n in kinds])
    rows = known.join(vectors, ["weighting", "n_topics", "doc_id"]).select(*RUN_COLS, "cluster_id", "vec")
    sums = (rows.select(*RUN_COLS, "cluster_id", F.posexplode("vec").alias("i", "x")).groupBy(*RUN_COLS, "cluster_id", "i")
            .agg(F.sum("x").alias("x"), F.count(F.lit(1)).alias("size"))
            .groupBy(*RUN_COLS, "cluster_id").agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("i", "x")))["x"].alias("total")))
    runs = sums.groupBy(*RUN_COLS).agg(F.collect_list(F.struct("cluster_id", "size", "total")).alias("clusters"))

    own = F.filter("clusters", lambda c: c["cluster_id"] == F.col("cluster_id"))[0]
    others = F.filter("clusters", lambda c: c["cluster_id"] != F.col("cluster_id"))
    a = F.round((own["size"] - _dot(F.col("vec"), own["total"])) / F.nullif(own["size"] - 1, F.lit(0)), 12)
    b = F.array_min(F.transform(others, lambda c: F.round(1 - _dot(F.col("vec"), c["total"]) / c["size"], 12)))
    measured = rows.join(bounded_broadcast(runs), RUN_COLS).select(*RUN_COLS, F.size("clusters").alias("n_clusters"), a.alias("a"), b.alias("b"))
    score = F.when(F.col("b").isNull(), None).when(F.col("a").isNull() | (F.greatest("a", "b") == 0), 0.0).otherwise(
        (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return measured.groupBy(*RUN_COLS, "n_clusters").agg(F.count(F.lit(1)).alias("n_members"), F.avg(score).alias("silhouette"))
