"""Cluster-run jobs against their reference SQL, plus export round trips."""

from __future__ import annotations

import hashlib
import json
import os

import pytest

from conftest import assert_same_rows
from corpuslab.operators import clusters as cl
from corpuslab.plans import clusters


@pytest.mark.parametrize("job,sql", [
    (clusters.flatten_cluster_runs, clusters.FLATTEN_CLUSTER_RUNS_SQL),
    (clusters.select_runs, clusters.SELECT_RUNS_SQL),
    (clusters.cluster_sizes, clusters.CLUSTER_SIZES_SQL),
    (clusters.drop_noise_clusters, clusters.DROP_NOISE_CLUSTERS_SQL),
    (clusters.attach_documents, clusters.ATTACH_DOCUMENTS_SQL),
    (clusters.cluster_bundles, clusters.CLUSTER_BUNDLES_SQL),
    (clusters.unbundle_clusters, clusters.UNBUNDLE_CLUSTERS_SQL),
    (clusters.story_export, clusters.STORY_EXPORT_SQL),
    (clusters.story_files, clusters.STORY_FILES_SQL),
    (clusters.url_manifest, clusters.URL_MANIFEST_SQL),
    (clusters.cluster_manifest, clusters.CLUSTER_MANIFEST_SQL),
    (clusters.cluster_scatter, clusters.CLUSTER_SCATTER_SQL),
    (clusters.corpus_stats, clusters.CORPUS_STATS_SQL),
    (clusters.export_corpus_jsonl, clusters.EXPORT_CORPUS_JSONL_SQL),
])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_story_name_of_known_url(spark):
    rows = spark.createDataFrame([("r", 1, 5, "http://example.com/a", "t", "x")],
                                 "run string, cluster_id int, doc_id long, url string, title string, text string")
    got = cl.story_rows(rows).collect()[0].story_name
    assert got == "555abfee588088d4e8c6a8804c57cfaa0d22510b.story"


def test_unbundle_rejects_unequal_lists(spark):
    bad = spark.createDataFrame([("r", 1, ["a", "b"], ["u"], ["t", "s"])],
                                "run string, clusterid int, text array<string>, originalurl array<string>, title array<string>")
    with pytest.raises(Exception, match="differ in length"):
        cl.unbundle(bad).collect()


def test_noise_boundary(spark):
    runs = spark.createDataFrame(
        [(["w", "20-topics", "kmeans", "7-clusters"], 0, list(range(10))),
         (["w", "20-topics", "kmeans", "7-clusters"], 1, list(range(10, 21))),
         (["w", "20-topics", "kmeans", "7-clusters"], 1, [20]),
         (["w", "20-topics", "kmeans", "8-clusters"], None, [])],
        "run_path array<string>, cluster_id int, members array<long>")
    kept = cl.drop_noise_clusters(cl.memberships(runs))
    assert sorted({r.cluster_id for r in kept.collect()}) == [1]
    assert kept.count() == 11


def test_story_export_writes_files(spark, sf01, tmp_path):
    out = str(tmp_path / "export")
    stories = clusters.story_export(spark, sf01, out=out).collect()
    names = {r.story_name for r in stories}
    files = set(os.listdir(os.path.join(out, "story_files")))
    assert files == names
    winners = {r.story_name: r.text for r in clusters.story_files(spark, sf01).collect()}
    for name in list(files)[:20]:
        with open(os.path.join(out, "story_files", name), encoding="utf-8") as fh:
            assert fh.read() == winners[name]
    for r in stories[:20]:
        assert r.story_name == hashlib.sha1(r.url.encode()).hexdigest() + ".story"
    urls = spark.read.text(os.path.join(out, "all_urls.txt")).count()
    meta = spark.read.text(os.path.join(out, "url_metadata.txt")).count()
    assert urls == meta == len(stories)


def test_headline_sample_is_seeded_and_bounded(spark, sf01):
    a = {tuple(r) for r in clusters.headline_report(spark, sf01, seed=7).collect()}
    b = {tuple(r) for r in clusters.headline_report(spark, sf01, seed=7).collect()}
    assert a == b
    sizes = clusters.cluster_sizes(spark, sf01).collect()
    per = {}
    for run, cid, doc, _ in a:
        per.setdefault((run, cid), set()).add(doc)
    expected = {r for r in sizes if not r.noise}
    assert len(per) == len(expected)
    for r in expected:
        run = f"{r.weighting}_{r.n_topics}-topics_{r.algorithm}_{r.k}-clusters"
        assert len(per[(run, r.cluster_id)]) == min(40, r.size)
