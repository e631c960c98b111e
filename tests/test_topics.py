"""Topic jobs against brute-force Python and NumPy versions, plus worked examples."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from corpuslab.functions.porter import stem
from corpuslab.operators import topics as tp
from corpuslab.plans import topics
from corpuslab.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:[-.'][\p{L}\p{N}]+)*|\.\.\.|--|[^\p{L}\p{N}\s]")
LISTS = ("english", "punctuation", "custom", "topic_extra")


@pytest.fixture(scope="module")
def corpus(spark, sf01):
    stop = {r.term.strip().lower() for r in read_table(spark, sf01, "stop_terms").collect()
            if r.list_name in LISTS and r.term.strip()}
    stop_stems = {stem(t) for t in stop}
    docs = {}
    for r in read_table(spark, sf01, "articles").collect():
        toks = [stem(t) for t in TOKEN.findall((r.text or "").lower())]
        docs[r.doc_id] = [t for t in toks if len(t) >= 3 and t not in stop_stems]
    return docs


def test_topic_tokens(spark, sf01, corpus):
    got = {(r.doc_id, r.pos): r.term for r in topics.topic_tokens(spark, sf01).collect()}
    want = {(d, i): t for d, ts in corpus.items() for i, t in enumerate(ts)}
    assert got == want


def test_stems_of_vocabulary(spark, sf01):
    got = {r.term: r.stem for r in topics.stem_terms(spark, sf01).collect()}
    assert got and all(stem(t) == s for t, s in got.items())
    assert all(regex.fullmatch("[a-z]+", t) for t in got)


def test_vocabulary_and_bag(spark, sf01, corpus):
    vocab = topics.vocabulary(spark, sf01).collect()
    df, cf = Counter(), Counter()
    for ts in corpus.values():
        cf.update(ts)
        df.update(set(ts))
    assert {r.term: (r.df, r.cf) for r in vocab} == {t: (df[t], cf[t]) for t in df}
    assert sorted(r.term_id for r in vocab) == list(range(len(vocab)))
    bag = {(r.doc_id, r.term): r.n for r in topics.bag_of_words(spark, sf01).collect()}
    assert bag == {(d, t): n for d, ts in corpus.items() for t, n in Counter(ts).items()}


def _tfidf(corpus):
    n = len(corpus)
    df = Counter(t for ts in corpus.values() for t in set(ts))
    out = {}
    for d, ts in corpus.items():
        w = {t: c * math.log2(n / df[t]) for t, c in Counter(ts).items()}
        w = {t: x for t, x in w.items() if x != 0}
        norm = math.sqrt(sum(x * x for x in w.values()))
        out.update({(d, t): x / norm for t, x in w.items()})
    return out


def test_tfidf(spark, sf01, corpus):
    got = {(r.doc_id, r.term): r.weight for r in topics.tfidf_weights(spark, sf01).collect()}
    want = _tfidf(corpus)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_tfidf_worked_example(spark):
    rows = [(1, "alpha alpha beta"), (2, "alpha gamma"), (3, "alpha beta gamma gamma"), (4, "alpha delta")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stop = spark.createDataFrame([("the", "english")], "term string, list_name string").select("term")
    w = {(r.doc_id, r.term): round(r.weight, 6)
         for r in tp.tfidf(tp.bag_of_words(tp.topic_token_arrays(docs, stop)), 4).collect()}
    assert w == {(1, "beta"): 1.0, (2, "gamma"): 1.0, (3, "beta"): 0.447214, (3, "gamma"): 0.894427,
                 (4, "delta"): 1.0}


def test_svd_factors_match_numpy(spark, sf01, corpus):
    weights = _tfidf(corpus)
    docs = sorted({d for d, _ in weights})
    terms = sorted({t for _, t in weights})
    di, ti = {d: i for i, d in enumerate(docs)}, {t: i for i, t in enumerate(terms)}
    a = np.zeros((len(docs), len(terms)))
    for (d, t), x in weights.items():
        a[di[d], ti[t]] = x
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    s = s[s > s[0] * 1e-9][:200]
    sig = [r.sigma for r in topics.fit_lsa(spark, sf01).orderBy("topic").collect()]
    assert np.allclose(sig, s, atol=1e-8)
    load = {}
    for r in topics.topic_loadings(spark, sf01).collect():
        load[(r.topic, r.term)] = r.loading
    for k in range(5):
        v = vt[k]
        i = max(range(len(terms)), key=lambda j: (abs(v[j]), -j))
        v = v if v[i] > 0 else -v
        got = np.array([load.get((k, t), 0.0) for t in terms])
        assert np.allclose(got, v, atol=1e-7)
    scores = {(r.doc_id, r.topic): r.score for r in topics.project_topics(spark, sf01).collect()}
    proj = a @ np.array([[load.get((k, t), 0.0) for k in range(3)] for t in terms])
    for d in docs[:50]:
        for k in range(3):
            assert abs(scores.get((d, k), 0.0) - proj[di[d], k]) < 1e-8


def test_coherence_and_tops(spark, sf01, corpus):
    n_docs = len(corpus)
    weights = _tfidf(corpus)
    docs_of = {}
    for (d, t) in weights:
        docs_of.setdefault(t, set()).add(d)
    load = {}
    for r in topics.topic_loadings(spark, sf01).collect():
        load.setdefault(r.topic, []).append((r.term, r.loading))
    coh = {r.topic: r.coherence for r in topics.topic_coherence(spark, sf01).collect()}
    for k in range(4):
        top = [t for t, _ in sorted(load[k], key=lambda x: (-x[1], x[0]))[:20]]
        vals = [math.log((len(docs_of[top[i]] & docs_of[top[j]]) / n_docs + 1e-12) / (len(docs_of[top[j]]) / n_docs))
                for i in range(1, len(top)) for j in range(i)]
        assert abs(coh[k] - sum(vals) / len(vals)) < 1e-9
    chosen = topics.choose_topic_count(spark, sf01).collect()[0].k
    tops = {(r.topic, r.rank): r.term for r in topics.topic_top_terms(spark, sf01).collect()}
    assert {t for t, _ in tops} == set(range(min(chosen, len(load))))
    for k in range(2):
        want = [t for t, _ in sorted(load[k], key=lambda x: (-abs(x[1]), x[0]))[:5]]
        assert [tops[(k, i)] for i in range(1, 6)] == want
    docs = topics.topic_top_documents(spark, sf01).collect()
    assert len(docs) == 10 * min(chosen, len(load))


def test_corpus_stopwords_example(spark):
    vocab = spark.createDataFrame([("a", 10), ("b", 6), ("c", 5)], "term string, df long")
    assert sorted(r.term for r in tp.corpus_stopwords(vocab).collect()) == ["a", "b"]


def test_short_and_stop_words_are_not_stemmed(spark, monkeypatch):
    monkeypatch.setattr(tp, "stem_arrays_udf", lambda words: F.transform(words, lambda w: F.concat(w, F.lit("-stemmed"))))
    docs = spark.createDataFrame([(1, "The cats of Oz, being 4 ... running, saw it"), (2, None)], "doc_id long, text string")
    stop = spark.createDataFrame([("the",), ("being",), ("...",)], "term string")
    found = {r.doc_id: r.terms for r in tp.topic_token_arrays(docs, stop).collect()}
    assert found == {1: ["cats-stemmed", "running-stemmed", "saw-stemmed"], 2: []}
