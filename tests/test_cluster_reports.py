"""Cluster keywords and scores against brute force; corpus and index files read from text."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpuslab.operators import clusters as cl
from corpuslab.plans.clusters import cluster_keywords
from corpuslab.sources import jsonl
from corpuslab.streaming.snapshots import VersionedTable

RNG = np.random.default_rng(3)


def test_silhouettes_equal_pairwise_distances(spark):
    vectors = {i: RNG.normal(size=4) for i in range(30)} | {30: np.zeros(4)}
    topics = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "doc_id long, scores array<double>")
    clusters = {0: list(range(12)), 1: list(range(12, 29)) + [0, 30], 2: [29, 99]}
    path = ["original_weight", "3-topics", "kmeans", "3-clusters"]
    runs = [(path, c, ids) for c, ids in clusters.items()] + [([*path[:3], "1-clusters"], 0, [1, 2])]
    members = cl.memberships(spark.createDataFrame(runs, "run_path array<string>, cluster_id int, members array<long>"))
    got = {r["k"]: r for r in cl.silhouettes(members, topics).collect()}

    kept = {c: [vectors[i][:3] / np.linalg.norm(vectors[i][:3]) for i in ids if i < 30] for c, ids in clusters.items()}
    scores = []
    for c, own in kept.items():
        for j, x in enumerate(own):
            a = [1 - x @ y for i, y in enumerate(own) if i != j]
            b = min(np.mean([1 - x @ y for y in other]) for d, other in kept.items() if d != c)
            scores.append((b - np.mean(a)) / max(np.mean(a), b) if a else 0.0)
    assert got[3]["silhouette"] == pytest.approx(np.mean(scores), abs=1e-9)
    assert (got[3]["n_clusters"], got[3]["n_members"]) == (3, 31)
    assert got[1]["silhouette"] is None
    assert cl.silhouettes(members.limit(0), topics).count() == 0


def test_keywords_rank_terms_by_mean_weight(spark):
    weights = [(d, f"t{t}", float(RNG.integers(1, 5)) / 8) for d in range(9) for t in RNG.choice(12, 5, replace=False)]
    members = spark.createDataFrame([("r", d % 2, d) for d in range(12)], "run string, cluster_id int, doc_id long")
    articles = spark.createDataFrame([(d,) for d in range(10)], "doc_id long")  # document 9 has no terms
    got = cl.keywords(members, articles, spark.createDataFrame(weights, "doc_id long, term string, weight double"), 4)
    sums = defaultdict(float)
    for d, term, weight in weights:
        sums[d % 2, term] += weight / 5
    want = []
    for c in (0, 1):
        best = sorted((-round(s, 9), t) for (own, t), s in sums.items() if own == c)[:4]
        want += [("r", c, i + 1, t, -s) for i, (s, t) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want


def test_keywords_of_odd_memberships_which_are_worked_out_once(spark, tmp_path):
    run = ["reweighted", "20-topics", "kmeans", "7-clusters"]
    tables = {
        "articles": ([(i, "big", "u", "t", None if i == 11 else "apple" if i % 2 else "pear") for i in range(1, 13)],
                     "doc_id long, collection string, original_url string, title string, text string"),
        "stop_terms": ([("the", "english")], "term string, list_name string"),
        "cluster_runs": ([(run, 0, [*range(1, 9), None, 99]), (run, 0, [*range(5, 12), 5]), (run, 0, [*range(5, 12), 5]), (run, 1, [12]),
                          (run, None, [*range(1, 13)]), (run, 2, None), (run, 3, [*range(100, 120)])],
                         "run_path array<string>, cluster_id int, members array<long>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = cluster_keywords(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("_".join(run), 0, 1, "appl", round(5 / 11, 9)), ("_".join(run), 0, 2, "pear", round(5 / 11, 9))]
    assert "explode(members" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_corpus_lines_are_numbered_across_files(spark):
    # Made up for this test: damaged, blank and odd JSON lines.
    files = [("c/b.json", '{"TITLE": "x", "n": 1}\n\n{"title": "cut'), ("c/a.json", '{"originalUrl": "u", "text": " T "}\n[1]\n'),
             ("c/aa.json", ""), ("d.json", '{"title": null, "text": 5} x\n{"text": "\\ud800"}')]
    rows = jsonl.numbered_lines(spark.createDataFrame(files, "path string, content string")).withColumn(
        "a", jsonl.parsed_articles("line")).collect()
    assert {(r["collection"], r["doc_id"]): r["a"]["readable"] for r in rows} == {
        ("c", 0): True, ("c", 1): False, ("c", 2): True, ("c", 3): False, ("c", 4): False, ("", 0): False, ("", 1): True}
    found = {(r["collection"], r["doc_id"]): tuple(r["a"])[1:] for r in rows if r["a"]["readable"]}
    assert found == {("c", 0): ("u", None, " T "), ("c", 2): (None, "x", None), ("", 1): (None, None, "?")}


def test_upserts_write_changed_rows_only(spark, tmp_path):
    schema = "k string, n long"
    table = VersionedTable(spark, str(tmp_path / "t"), ["k"], spark.createDataFrame([], schema).schema, batches_per_copy=3)
    want = {}
    for batch in range(5):
        rows = [("a", batch), (None, 10 * batch), (f"only{batch}", 1)]
        for _ in range(2):  # a batch may be replayed
            table.upsert(spark.createDataFrame(rows, schema), batch)
        want |= dict(rows)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want.items(), key=str)
    assert spark.read.parquet(str(tmp_path / "t" / "v=4")).count() == 3
    assert table.versions("full") == [2]


def test_json_lines_become_python_objects_in_slices():
    lines = pa.array(['{"Title": "T", "text": "%s"}' % ("long text " * 500)] * 4_000 + ["no JSON"])
    tracemalloc.start()
    found = jsonl.parsed_articles.func(lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 4_001 and found[0].as_py() == {"readable": True, "original_url": None, "title": "T", "text": "long text " * 500}
    assert found[-1].as_py() == {"readable": False, "original_url": None, "title": None, "text": None}
    assert peak < 10_000_000
