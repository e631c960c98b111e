"""Sentence, tag and sense jobs: reference SQL where it can state them, brute force otherwise."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from corpuslab.operators import language as lg
from corpuslab.plans import language, words
from corpuslab.sources.tables import read_table

WORD = re.compile(r"[^\W_]+(?:[-.'][^\W_]+)*|\.\.\.|--|[^\w\s]|_")
ABBR = ("Mr", "Ms", "Mrs", "Dr", "U.S", "N.Y", "a.m", "p.m")


def py_tokens(text):
    return WORD.findall(text or "")


def py_sentences(text):
    if text is None:
        return []
    out, start, i, n = [], 0, 0, len(text)
    while i < n:
        if text[i] in ".?!…":
            j = i + 1
            while j < n and text[j] in "\"'”’»“‘":
                j += 1
            rest = text[j:]
            ends = rest.strip() == "" or (rest[:1].isspace() and not rest.lstrip()[:1].islower())
            guarded = text[i] == "." and any(
                text[:i].endswith(a) and (i - len(a) == 0 or not text[i - len(a) - 1].isalpha())
                for a in ABBR)
            if ends and not guarded:
                out.append(text[start:j])
                start = j
            i = j
        else:
            i += 1
    out.append(text[start:])
    return [s.strip() for s in out if s.strip()]


@pytest.mark.parametrize("job,sql", [
    (language.tag_pos, language.TAG_POS_SQL),
    (language.sense_pos, language.SENSE_POS_SQL),
    (language.pos_subset_counts, language.POS_SUBSET_COUNTS_SQL),
])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), sql, d)


def test_sentences_match_brute_force(spark, sf01):
    docs = read_table(spark, sf01, "articles").select("doc_id", "text").collect()
    want = {(r.doc_id, i, s) for r in docs for i, s in enumerate(py_sentences(r.text))}
    got = {tuple(r) for r in language.split_sentences(spark, sf01).collect()}
    assert got == want


def test_sentence_rules(spark):
    # Made-up text covering abbreviations, quotes and lowercase continuations.
    text = 'Mr. Smith came at 9 a.m. Today. "Is it?" she asked. it was fine! Then… U.S. Ok'
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = [r.sentence for r in lg.split_sentences(df).orderBy("sent_idx").collect()]
    assert got == py_sentences(text) == ['Mr. Smith came at 9 a.m. Today.', '"Is it?" she asked. it was fine!',
                                         'Then…', 'U.S. Ok']


def test_lesk_worked_example(spark):
    senses = spark.createDataFrame(
        [("bank", "n", "bank.n.01", "land beside river"), ("bank", "n", "bank.n.02", "money lender")],
        "lemma string, pos string, sense_id string, gloss string")
    lexicon = spark.createDataFrame([("bank", "NN", 5)], "word string, tag string, freq long")
    for text, want in [("river bank flooded", "bank.n.01"), ("the bank opened", "bank.n.02")]:
        sents = lg.split_sentences(spark.createDataFrame([(1, text)], "doc_id long, text string"))
        tagged = lg.with_tags(lg.sentence_tokens(sents, ["the"], lg.gloss_words(senses)), lexicon)
        got = {r.token: r.sense_id for r in lg.choose_senses(tagged, senses, ["the"]).collect()}
        assert got["bank"] == want


def test_senses_match_brute_force(spark, sf01):
    stop = {r.term for r in words.build_stoplist_job(spark, sf01).collect()}
    lex = defaultdict(Counter)
    for r in read_table(spark, sf01, "pos_lexicon").collect():
        lex[r.word][r.tag] += r.freq
    best = {w: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for w, c in lex.items()}
    inv = defaultdict(list)
    for r in read_table(spark, sf01, "sense_inventory").distinct().collect():
        inv[r.lemma].append((r.pos, r.sense_id, set(r.gloss.lower().split())))
    want = {}
    for r in read_table(spark, sf01, "articles").collect():
        for si, sent in enumerate(py_sentences(r.text)):
            toks = py_tokens(sent)
            ctx = {t.lower() for t in toks} - stop
            for pos, tok in enumerate(toks):
                low = tok.lower()
                if low in stop:
                    continue
                tag = best.get(tok) or best.get(low) or "NN"
                wn = {"NN": "n", "JJ": "a", "VB": "v", "RB": "r"}.get(tag[:2], "")
                cands = [(len(ctx & g), sid) for p, sid, g in inv.get(low, []) if wn == "" or p == wn]
                want[(r.doc_id, si, pos)] = (tok, max(cands)[1] if cands else None)
    got = {(r.doc_id, r.sent_idx, r.pos): (r.token, r.sense_id)
           for r in language.disambiguate_senses(spark, sf01).collect()}
    assert got == want
    counts = Counter(v[1] for v in want.values() if v[1] is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:30]
    got_top = [(r.rank, r.sense_id, r.n) for r in language.top_senses(spark, sf01).orderBy("rank").collect()]
    assert got_top == [(i + 1, s, n) for i, (s, n) in enumerate(top)]


def test_sense_with_most_shared_words_wins(spark):
    senses = spark.createDataFrame(
        [("bank", "n", "bank.n.01", "money house"), ("bank", "n", "bank.n.02", "river side"), ("bank", "v", "bank.v.01", "river money")],
        "lemma string, pos string, sense_id string, gloss string")
    sentences = spark.createDataFrame([(1, 0, "Bank by the river"), (1, 1, "Bank")], "doc_id long, sent_idx int, sentence string")
    toks = lg.sentence_tokens(sentences, ["the", "by"], lg.gloss_words(senses)).withColumn("tag", F.lit("NN"))
    chosen = lg.choose_senses(toks, senses, ["the", "by"])
    assert sorted((r.sent_idx, r.token, r.sense_id) for r in chosen.collect()) == [
        (0, "Bank", "bank.n.02"), (0, "river", None), (1, "Bank", "bank.n.02")]
    assert "hashpartitioning(doc_id" not in chosen._jdf.queryExecution().executedPlan().toString()
    top = lg.top_senses(chosen, senses)
    assert [tuple(r) for r in top.collect()] == [(1, "bank.n.02", 2, ["bank"])]
    assert top._jdf.queryExecution().optimizedPlan().toString().count("array_max(") == 1, "every sense is chosen once"


def test_only_periods_are_compared_with_abbreviations(spark):
    assert re.match(r"\(\(\?:\\\.", lg.SENTENCE_BOUNDARY), "a period comes first"
    texts = ["Dr. No met Mr. X. HMr. Y left at 5 p.m. Then U.S. Steel rose.", "Mr.. Next", "Mr.", "Ends. 'So.' \n Yes", ".", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(lg.sentence_array(F.col("text")).alias("s"))
    assert [row.s for row in rows.collect()] == [py_sentences(text) for text in texts]


def test_word_classes_are_counted_as_written(spark, tmp_path):
    tables = {
        "articles": ([(1, "big", "u", "t", "Rivers flow fast. Rivers flow. The new river"), (2, "big", "u", "t", None)],
                     "doc_id long, collection string, original_url string, title string, text string"),
        "pos_lexicon": ([("rivers", "NNS", 2), ("river", "NN", 2), ("flow", "VBP", 3), ("flow", "NN", 1), ("fast", "RB", 1), ("new", "JJ", 1),
                         ("the", "DT", 1)], "word string, tag string, freq long"),
        "stop_terms": ([("new", "english")], "term string, list_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = language.pos_word_counts(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("adverbs", "fast", 1), ("nouns", "Rivers", 2), ("nouns", "river", 1), ("verbs", "flow", 2)]
