"""Training-data operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpuslab.llm import (bpe, exact_copies, language_model, ngram_join, packing, quality, repeats, token_trees, toxicity,
                           vector_search)
from corpuslab.llm.common import tokenizer_file
from corpuslab.llm.word_table import WordTable

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdeéß"), 6)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


PASSAGE, BASE = prose(60), prose(300)
# Made up for these tests: copies, near copies, a shared passage, repetition, special tokens and white space.
TEXTS = [None, "", " ", "a", BASE, BASE, BASE.upper(), BASE + " end", prose(100) + " " + PASSAGE + " " + prose(90),
         prose(20) + "\n" + PASSAGE, "na " * 300, "x<|endoftext|> y  z\n \n", "one two three", "ONE two three", prose(2500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, tokenizer):
    ids = bpe.encode(F.col("text"), tokenizer_file())
    for row in docs.select("text", ids.alias("ids"), bpe.decode(ids, tokenizer_file()).alias("back")).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_encoding_of_unusual_white_space_and_long_words(spark, tokenizer):
    texts = ["three\u00a0 four\x1c five", "a\u2003 b", " \t x  \n y ", "x" * 30_000, "\u00e9\u0301 \U0001f600 \U0001f600", BASE, BASE]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    ids = bpe.encode(F.col("text"), tokenizer_file())
    found = rows.select("text", ids.alias("ids"), bpe.decode(ids, tokenizer_file()).alias("back")).collect()
    assert Counter(row["back"] for row in found) == Counter(texts)
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(row["text"], add_special_tokens=False).ids


def test_whole_texts_have_the_ids_of_their_words(docs, tokenizer):
    rows = docs.select("text", bpe.encode(F.col("text"), tokenizer_file(), by_words=False).alias("ids")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids


def test_direct_encoding_leaves_the_word_table_empty():
    table = WordTable(tokenizer_file())
    assert table.encode_directly([BASE, "na na"]) == WordTable(tokenizer_file()).encode([BASE, "na na"])
    assert list(table.ids) == [""]


def test_token_tree_follows_edits(tokenizer):
    table = WordTable(tokenizer_file())
    for _ in range(60):
        text = prose(int(RNG.integers(0, 120)))
        tree = token_trees.TokenTree(text, table, leaf_units=4)
        start = int(RNG.integers(0, len(text) + 1))
        end = min(len(text), start + int(RNG.integers(0, 50)))
        new = str(RNG.choice(["", " ", "x", " é ", "  \n", "12 "]))
        tree.edit(start, end, new)
        text = text[:start] + new + text[end:]
        assert "".join(tree.leaves) == text
        assert tree.tokens[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_a_text_full_of_edits_keeps_small_leaves(tokenizer):
    text = "1234 " * 4000
    tree = token_trees.TokenTree(text, WordTable(tokenizer_file()))
    encoded = sum(tree.edit(at, at + 4, "[masked]") for at in range(len(text) - 5, -1, -5))
    assert "".join(tree.leaves) == "[masked] " * 4000
    assert tree.tokens[1] == len(tokenizer.encode("[masked] " * 4000, add_special_tokens=False).ids)
    assert max(map(len, tree.leaves)) < 40 * token_trees.LEAF_UNITS
    assert encoded < 4000 * 40 * token_trees.LEAF_UNITS


def edited(text: str | None, edits: list[tuple] | None) -> str:
    """Edits from the last position to the first, each cut off where a later one starts."""
    text, limit = text or "", len(text or "")
    for start, end, new in reversed(sorted(edits or [], key=lambda e: e[0])):
        start, end = min(start, len(text)), min(end, limit)
        text, limit = text[:start] + (new or "") + text[max(start, end):], min(limit, start)
    return text


def test_counts_after_two_rounds_of_edits(spark, tokenizer):
    def size(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    # Made up for this test: overlapping edits, two at one place, a null replacement, positions past the end.
    first = [(3, 9, "[masked]"), (7, 12, None), (40, 40, " new"), (40, 44, "é"), (5000, 6000, " end")]
    second = [(0, 2, ""), (30, 35, " 12 ")]
    rows = [(i, text, edits, "x") for i, (text, edits) in enumerate([(None, first), ("", None), (BASE, first), (BASE, []), ("ab", first)])]
    edits_type = "array<struct<start:int,end:int,replacement:string>>"
    docs = spark.createDataFrame(rows, f"doc_id int, text string, edits {edits_type}, tree string")
    kept = token_trees.count_after_edits(docs, tokenizer_file(), keep_trees=True)
    more = kept.withColumn("edits", F.array(*[
        F.struct(F.lit(s).alias("start"), F.lit(e).alias("end"), F.lit(new).alias("replacement")) for s, e, new in second]))
    again = {r["doc_id"]: r for r in token_trees.count_after_more_edits(more, tokenizer_file()).collect()}
    plain = {r["doc_id"]: r for r in token_trees.count_after_edits(docs, tokenizer_file()).collect()}
    for i, text, edits, _ in rows:
        once = edited(text, edits)
        twice = edited(once, second)
        assert plain[i][1:4] == (size(text or ""), size(once), len(once))
        assert again[i][1:4] == (size(once), size(twice), len(twice))
        assert "".join(again[i]["tree"]["leaves"]) == twice
    assert again[2]["n_chars_encoded"] < len(BASE) / 2
    assert token_trees.count_after_edits(docs.filter("false"), tokenizer_file()).count() == 0


def test_packing_fills_sequences_and_loses_no_token(docs, empty, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer_file(), capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        size = sum(n for _, n in parts)
        assert size <= 64 and size & (size - 1) == 0
    for i, text in enumerate(TEXTS):
        joined = [t for start in sorted(texts[i]) for t in texts[i][start]]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def weak(chunk):
    """One byte that many chunks share."""
    return F.substring(F.unhex(F.sha2(chunk, 256)), 1, 1)


@pytest.mark.parametrize("digest", [exact_copies.sha256, weak])
def test_exact_copies_keep_the_largest_id(docs, empty, digest):
    groups = defaultdict(list)
    lower = [bytes((t or "").encode()).lower() for t in TEXTS]
    for i, text in enumerate(lower):
        groups[text].append(i)
    for row in exact_copies.find_exact_copies(docs, digest).collect():
        own = groups[lower[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), row["doc_id"] == max(own))
        assert row["text_sha256"] == hashlib.sha256(lower[row["doc_id"]]).hexdigest()
    assert exact_copies.find_exact_copies(empty).count() == 0


def test_chunks_join_to_the_text(spark):
    texts = [None, "", "\n\n", "a\nb", "é😀" * 5000 + "\n" + "x" * 4096 + "\r\n", BASE]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", exact_copies.chunks(F.col("text")).alias("chunks")).collect()
    assert all("".join(r["chunks"] or []) == (r["text"] or "") and all(len(c) <= 4097 for c in r["chunks"] or []) for r in found)
    found = exact_copies.shared_digests(rows.union(rows), weak)
    assert exact_copies.shared_digests(rows.union(rows)) == [] and len(found) < 7


def test_longest_previous_factors_equal_brute_force():
    for size in (1, 2, 3, 40, 90):
        text = "".join(RNG.choice(list("ab"), size))
        order = sorted(range(size), key=lambda i: text[i:])

        def shared(i, j):
            return len(os.path.commonprefix([text[i:], text[j:]]))

        common = np.array([0, *(shared(i, j) for i, j in zip(order, order[1:]))])
        got = repeats.longest_previous(np.array(order), common)
        assert got.tolist() == [max((shared(i, j) for j in range(i)), default=0) for i in order]


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_equal_brute_force(docs, empty, keep_first):
    data = [(t or "").encode() for t in TEXTS]
    seen = defaultdict(list)
    for i, text in enumerate(data):
        for at in range(len(text) - 199):
            seen[text[at:at + 200]].append((i, at))
    gone = [bytearray(len(t)) for t in data]
    for places in seen.values():
        for i, at in places[1:] if keep_first else places if len(places) > 1 else []:
            gone[i][at:at + 200] = b"\1" * 200
    for row in repeats.cut_repeats(docs, 200, keep_first, whole_characters=False).collect():
        own = gone[row["doc_id"]]
        assert bytes(row["cut"]["kept"]) == bytes(c for c, g in zip(data[row["doc_id"]], own) if not g)
        assert row["cut"]["n_removed"] == sum(own)
    assert repeats.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("large", [1, 64])
def test_similar_groups_equal_brute_force(docs, empty, large, monkeypatch):
    monkeypatch.setattr(ngram_join, "LARGE", large)
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_groups(empty).count() == 0


def test_vector_search_equals_brute_force(spark):
    x = RNG.integers(-3, 4, (60, 5))
    rows = [(i, [j for j in range(5) if v[j]], [int(w) for w in v if w]) for i, v in enumerate(x)] + [(99, None, None)]
    vectors = spark.createDataFrame(rows, "id long, terms array<int>, weights array<long>")
    got = defaultdict(list)
    for r in vector_search.top_k(vectors, F.col("id") % 7 == 0, k=4, block_rows=20, block_queries=5).orderBy("rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 60, 7):
        best = sorted(((-int(x[q] @ x[i]), i) for i in range(60) if i != q))[:4]
        assert got[q] == [(i, -s) for s, i in best]


def test_likelihoods(docs, empty):
    words = [(t or "").encode().lower().split() for t in TEXTS]
    learn = [i % 3 != 0 for i in range(len(TEXTS))]
    counts = Counter(w for own, used in zip(words, learn) if used for w in own)
    ends = sum(learn)
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for row in language_model.score_texts(docs.withColumn("learn", F.col("doc_id") % 3 != 0)).collect():
        own = words[row["doc_id"]]
        want = sum(log10((c + 1) / (total + distinct + 1)) for c in [*(counts[w] for w in own), ends])
        assert row["base_score"] == pytest.approx(want) and row["train_tokens"] == total and row["score"] < 0
    assert language_model.score_texts(empty.withColumn("learn", F.lit(True))).count() == 0


def test_string_counts_are_added_up_before_they_leave_the_task(monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 10)
    texts = ["to be or not to be", None, "", "To be", "é" * 7, "to be or not to be"]
    batch = pd.DataFrame({"text": texts, "learn": [True, True, False, False, True, True]})
    found = pd.concat(language_model._count_strings(iter([batch, batch[:0]])))
    want = Counter()
    for text, learn in zip(texts, batch["learn"]):
        padded = b"\xff" * 5 + (text or "").encode().lower() + b"\xff"
        want.update({int.from_bytes(padded[i:i + 6]): 0 for i in range(len(padded) - 5)})
        want.update(int.from_bytes(padded[i:i + 6]) for i in range(len(padded) - 5) if learn)
    assert found.groupby("string")["n"].sum().to_dict() == want
    assert not found[found["n"] > 0]["string"].duplicated().any()
    assert language_model.sorted_distinct(np.array([5, -1, 5, 3, -1])).tolist() == [-1, 3, 5]
    assert language_model.sorted_distinct(np.array([], "i8")).tolist() == []


def test_strings_after_one_byte_are_dealt_to_several_tasks(spark, monkeypatch):
    before = np.repeat(np.arange(97, 117), 20) << 16 | ord("e") << 8
    rows = [(int(s), int(n)) for s, n in zip(before | np.tile(np.arange(97, 117), 20), RNG.integers(0, 9, 400))]
    counts = spark.createDataFrame(rows, "string long, n long")
    whole = {r["string"]: r["score"] for r in language_model.string_scores(counts).collect()}
    monkeypatch.setattr(language_model, "GROUP_STRINGS", 20, raising=False)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        parts = language_model.string_scores(counts).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, old)
    assert len({r["task"] for r in parts}) > 1
    assert {r["string"]: r["score"] for r in parts} == pytest.approx(whole)


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_labels(spark, module, column):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", F.col(column).cast("double").alias("label"))
    model = module.fit(docs, labels.filter("doc_id % 5 != 0"))
    held = docs.join(labels.filter("doc_id % 5 = 0"), "doc_id").withColumn("hit", (model.score(F.col("text")) >= 0.5) == (F.col("label") == 1))
    assert held.agg(F.avg(F.col("hit").cast("double"))).first()[0] > 0.95
    none = module.fit(docs, labels.filter("false"))
    assert 0 <= docs.limit(1).select(none.score(F.lit(None).cast("string"))).first()[0] <= 1
