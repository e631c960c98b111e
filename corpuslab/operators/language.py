"""Sentences, part-of-speech tags and word senses.

* Sentences end after ``.``, ``?``, ``!`` or ``…`` (plus any quotes right
  after) when white space and a non-lowercase character, or the end of the
  text, follow; the periods of a few abbreviations never end a sentence.
* A token's tag is the most frequent tag of its exact form in the tagged-word
  lexicon, else of its lowercase form, else ``NN``.
* A content word's sense is the candidate whose gloss shares most words with
  the sentence (simplified Lesk), ties to the greatest sense id.

The lexicon and the sense inventory are fixed-size tables; they are joined by
broadcast after a size check. Everything else stays in the document's or
sentence's row until a final per-term count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.functions.arrays import posexplode_rows
from corpuslab.functions.text import lowercase, strip_space, tokens
from corpuslab.session import BROADCAST_MAX_ROWS, bounded_broadcast

# Abbreviations whose final period never ends a sentence (case-sensitive).
ABBREVIATIONS = ("Mr", "Ms", "Mrs", "Dr", "U.S", "N.Y", "a.m", "p.m")
CLOSING_QUOTES = "\"'”’»“‘"

# Looks back from behind a period, so that other characters are passed over without a look at abbreviations.
_GUARD = "".join(f"(?<!(?<!\\p{{L}}){a.replace('.', chr(92) + '.')}\\.)" for a in ABBREVIATIONS)
# A sentence end: punctuation and closing quotes, then white space and a
# character that is not a lowercase letter, or the end of the text.
SENTENCE_BOUNDARY = (f"((?:\\.{_GUARD}|[?!…])[{CLOSING_QUOTES}]*)"
                     r"(?=\s+[^\s\p{Ll}]|\s*$)")
_MARK = "\u0001"

# First two letters of a Penn tag → word-sense class.
SENSE_CLASSES = {"NN": "n", "JJ": "a", "VB": "v", "RB": "r"}
# Penn tag prefixes counted by the part-of-speech job.
POS_CLASSES = {"nouns": "NN", "verbs": "VB", "adjectives": "JJ", "adverbs": "RB"}
MIN_WORD_LENGTH = 3

# Endings that tell the tag of an unknown word; the first that fits counts.
WORD_ENDINGS = (("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("s", "NNS"))

# (tag, becomes, if this tag is among, so many tokens before it), applied in order.
CONTEXT_RULES = (("NN", "VB", "TO", 1), ("VBP", "VB", "MD", 3), ("NN", "VB", "MD", 2), ("VB", "NN", "DT", 2), ("VBD", "VBN", "VBZ", 3))


def sentence_array(text: Column) -> Column:
    """Ordered, trimmed, non-empty sentences of ``text`` (empty array for null)."""
    marked = F.regexp_replace(text, SENTENCE_BOUNDARY, "$1" + _MARK)
    parts = F.transform(F.split(marked, _MARK, -1), lambda s: strip_space(s))
    return F.coalesce(F.filter(parts, lambda s: s != ""), F.array().cast("array<string>"))


def split_sentences(docs: DataFrame) -> DataFrame:
    """One row per sentence: ``doc_id, sent_idx, sentence``."""
    rows = posexplode_rows(docs, sentence_array(F.col("text")), ("doc_id",), "sent_idx", "sentence")
    return rows.select("doc_id", F.col("sent_idx").cast("int"), "sentence")


def best_tags(lexicon: DataFrame) -> DataFrame:
    """``word, tag``: per exact word form, the tag of greatest summed freq (ties: smallest tag)."""
    summed = lexicon.groupBy("word", "tag").agg(F.sum("freq").alias("f"))
    return summed.groupBy("word").agg(
        F.min_by("tag", F.struct((-F.col("f")).alias("nf"), F.col("tag"))).alias("tag"))


def with_tags(toks: DataFrame, lexicon: DataFrame, column: str = "token") -> DataFrame:
    """Adds ``tag``: exact-form lexicon tag, else lowercase-form tag, else ``NN``."""
    best = bounded_broadcast(best_tags(lexicon))
    exact = best.select(F.col("word").alias("__w1"), F.col("tag").alias("__t1"))
    lower = best.select(F.col("word").alias("__w2"), F.col("tag").alias("__t2"))
    joined = (toks.join(exact, F.col(column) == F.col("__w1"), "left")
              .join(lower, lowercase(column) == F.col("__w2"), "left"))
    return joined.withColumn("tag", F.coalesce("__t1", "__t2", F.lit("NN"))) \
        .drop("__w1", "__t1", "__w2", "__t2")


def guessed_tag(token: str, pos: int) -> str:
    """Tag of a word that the lexicon lacks, from its form and place in the sentence."""
    if any(c.isdigit() for c in token):
        return "CD"
    if pos and token[0].isupper():
        return "NNP"
    return next((tag for ending, tag in WORD_ENDINGS if token.endswith(ending)), "NN")


def in_context(tags: list[str]) -> list[str]:
    """Applies ``CONTEXT_RULES`` in order; each sees the tags that the one before left."""
    for old, new, cue, reach in CONTEXT_RULES:
        if old in tags and cue in tags:
            tags = [new if tag == old and cue in tags[max(0, i - reach):i] else tag for i, tag in enumerate(tags)]
    return tags


def context_tags(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``doc_id, sent_idx, pos, token, tag`` with tags that depend on the form of unknown words and on neighbours.

    Every sentence is tagged within its row. The lexicon has a fixed size,
    which is checked, and is sent to every worker.
    """
    words = best_tags(lexicon).limit(BROADCAST_MAX_ROWS + 1).collect()
    if len(words) > BROADCAST_MAX_ROWS:
        raise ValueError(f"a lexicon of over {BROADCAST_MAX_ROWS} words is too large to send to every worker")
    known = {row["word"]: row["tag"] for row in words}

    @F.pandas_udf("array<string>")
    def tag(sentences: pd.Series) -> pd.Series:
        return pd.Series([in_context([known.get(t) or known.get(t.lower()) or guessed_tag(t, i) for i, t in enumerate(tokens)])
                          for tokens in sentences], dtype=object)

    split = sentences.select("doc_id", "sent_idx", tokens(F.col("sentence")).alias("__t"))
    pairs = split.select("doc_id", "sent_idx", F.arrays_zip(F.col("__t").alias("token"), tag("__t").alias("tag")).alias("__p"))
    return posexplode_rows(pairs, "__p", ("doc_id", "sent_idx"), "pos", "p").select("doc_id", "sent_idx", "pos", "p.token", "p.tag")


def sense_class(tag: Column) -> Column:
    """``n``, ``a``, ``v``, ``r`` for NN*, JJ*, VB*, RB* tags; otherwise ``''``."""
    prefix = F.substring(tag, 1, 2)
    out = F.lit("")
    for p, c in SENSE_CLASSES.items():
        out = F.when(prefix == p, F.lit(c)).otherwise(out)
    return out


def pos_counts(tagged: DataFrame, stop_list: list[str], classes: dict[str, str] = POS_CLASSES) -> DataFrame:
    """``class, term, n`` for tagged tokens of each class, stop and short words removed.

    One pass: each token is labelled with its class, then counted once.
    """
    kept = tagged.filter((F.length("token") >= MIN_WORD_LENGTH) & ~lowercase("token").isin(stop_list))
    label = F.lit(None).cast("string")
    for name, prefix in classes.items():
        label = F.when(F.col("tag").startswith(prefix), F.lit(name)).otherwise(label)
    return (kept.withColumn("class", label).filter(F.col("class").isNotNull())
            .groupBy("class", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("n")))


def gloss_words(senses: DataFrame) -> list[str]:
    """Distinct words of all glosses: the only context words that can decide between senses."""
    words = senses.select(F.explode(_words(F.col("gloss"))).alias("word")).distinct()
    return sorted(row["word"] for row in words.collect())  # the inventory has a fixed size


def _words(gloss: Column) -> Column:
    return F.array_distinct(F.split(F.lower(strip_space(gloss)), r"\s+"))


def sentence_tokens(sentences: DataFrame, stop_list: list[str], known: list[str]) -> DataFrame:
    """Per sentence token: ``doc_id, sent_idx, pos, token, context``.

    ``context`` is the sentence's distinct lowercased non-stop tokens among
    ``known``, computed once in the sentence row; its size does not grow with
    the sentence beyond that list.
    """
    useful = sorted(set(known).difference(stop_list))
    staged = sentences.select("doc_id", "sent_idx", tokens(F.col("sentence")).alias("__t"))
    staged = staged.withColumn(
        "context", F.array_distinct(F.filter(F.transform("__t", lambda t: lowercase(t)), lambda t: t.isin(useful))))
    return posexplode_rows(staged, "__t", ("doc_id", "sent_idx", "context"), "pos", "token")


def choose_senses(tagged: DataFrame, senses: DataFrame, stop_list: list[str]) -> DataFrame:
    """``doc_id, sent_idx, pos, token, sense_id`` for every non-stop token.

    Candidates share the token's lowercase form as lemma and, unless the
    token's sense class is ``''``, its class. The score is the number of the
    sentence's context words among the gloss words; ties go to the greatest
    sense id; no candidate gives null. Each lemma's senses are one row of the
    joined inventory, so the choice is made within the token's row.
    """
    sense = F.struct("pos", "sense_id", _words(F.col("gloss")).alias("gloss"))
    inventory = bounded_broadcast(senses.filter(F.col("sense_id").isNotNull()).groupBy(F.col("lemma").alias("__lemma")).agg(
        F.collect_list(sense).alias("__senses")))
    content = (tagged.withColumn("__lemma_key", lowercase("token"))
               .filter(~F.col("__lemma_key").isin(stop_list))
               .withColumn("__wn", sense_class(F.col("tag"))))
    found = content.join(inventory, F.col("__lemma_key") == F.col("__lemma"), "left")
    fitting = F.filter("__senses", lambda s: (F.col("__wn") == "") | (s["pos"] == F.col("__wn")))
    best = F.array_max(F.transform(fitting, lambda s: F.struct(
        F.size(F.array_intersect("context", s["gloss"])).alias("score"), s["sense_id"].alias("sense_id"))))
    return found.select("doc_id", "sent_idx", "pos", "token", best["sense_id"].alias("sense_id"))


def top_senses(chosen: DataFrame, senses: DataFrame, n: int = 30) -> DataFrame:
    """``rank, sense_id, n, lemmas``: the ``n`` most chosen senses (ties: sense id)."""
    # Tokens without a sense are dropped after counting: a filter before it would make Spark choose every sense twice.
    counts = chosen.groupBy("sense_id").agg(F.count("sense_id").alias("n")).filter(F.col("n") > 0)
    top = counts.orderBy(F.col("n").desc(), F.col("sense_id")).limit(n)
    # The window sees only the n rows kept by the limit.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("sense_id"))))
    lemmas = senses.groupBy("sense_id").agg(F.sort_array(F.collect_set("lemma")).alias("lemmas"))
    return ranked.join(lemmas, "sense_id", "left").select(
        F.col("rank").cast("int"), "sense_id", "n", "lemmas")
