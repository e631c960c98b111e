"""Boilerplate removal: split raw pages into blocks and keep the content blocks.

Classification follows the published jusText method (Pomikálek 2011) with its
default thresholds:

1. Context-free, first rule that applies: link text above 20% of the block,
   a ``©`` or a ``<select>`` block → bad; under 70 characters → bad if it has
   link text, else short; stopword share ≥ 0.32 → good if over 200 characters,
   else near-good; share ≥ 0.30 → near-good; otherwise bad.
2. A short heading followed by a good block within 200 characters becomes
   near-good.
3. A short block takes the class of its nearest good/bad neighbours when they
   agree (page edges count as bad); when they differ it is good only if a
   near-good block lies on the bad side. A near-good block is good unless both
   such neighbours are bad.
4. A heading that ended bad but was not bad at first becomes good when a good
   block follows within 200 characters.

Each page is processed inside its own row with array functions, so the job
has no shuffle and needs no page key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.html import collapse_space, decode_entities

MAX_LINK_DENSITY = 0.2
LENGTH_LOW = 70
LENGTH_HIGH = 200
STOPWORDS_LOW = 0.30
STOPWORDS_HIGH = 0.32
MAX_HEADING_DISTANCE = 200

# Markup whose content is never page text.
_HIDDEN = (r"(?is)<head\b.*?</head\s*>|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
           r"|<!--.*?-->|<noscript\b.*?</noscript\s*>")
# Tags that start or end a block of text.
BLOCK_TAGS = ("p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd",
              "table", "tr", "td", "th", "article", "section", "header", "footer", "nav", "aside",
              "main", "blockquote", "pre", "form", "select", "option", "address", "figure",
              "figcaption", "body", "html", "center", "title")
_OPEN = r"(?i)<\s*(" + "|".join(BLOCK_TAGS) + r")\b[^>]*>"
_CLOSE = r"(?i)<\s*/\s*(?:" + "|".join(BLOCK_TAGS) + r")\s*>|(?i)<br\s*/?>\s*<br\s*/?>"
_MARK = "\u0001"
_LINK = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
_TAG = r"(?s)<[^>]*>"


def _text_of(fragment: Column) -> Column:
    return collapse_space(decode_entities(F.regexp_replace(fragment, _TAG, " ")))


def blocks(html: Column, stop_list: list[str]) -> Column:
    """Array of non-empty blocks: ``tag, text, length, link_chars, stop_share, heading, select``."""
    body = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " ")
    marked = F.regexp_replace(F.regexp_replace(body, _OPEN, _MARK + "<$1>"), _CLOSE, _MARK)
    parts = F.split(marked, _MARK, -1)

    def describe(part):
        tag = F.lower(F.regexp_extract(part, r"^<([A-Za-z0-9]+)>", 1))
        text = _text_of(part)
        links = F.array_join(F.transform(F.regexp_extract_all(part, F.lit(_LINK), 1), _text_of), "")
        words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
        n_words = F.size(words)
        n_stop = F.size(F.filter(words, lambda w: w.isin(stop_list)))
        return F.struct(
            tag.alias("tag"), text.alias("text"), F.length(text).alias("length"),
            F.length(links).alias("link_chars"),
            F.when(n_words > 0, n_stop / n_words).otherwise(F.lit(0.0)).alias("stop_share"),
            tag.rlike("^h[1-6]$").alias("heading"),
            tag.isin("select", "option").alias("select"))

    return F.filter(F.transform(parts, describe), lambda b: b["length"] > 0)


def context_free_class(b: Column) -> Column:
    density = F.when(b["length"] > 0, b["link_chars"] / b["length"]).otherwise(F.lit(0.0))
    return (F.when((density > MAX_LINK_DENSITY) | b["text"].contains("©") | b["select"], F.lit("bad"))
            .when(b["length"] < LENGTH_LOW,
                  F.when(b["link_chars"] > 0, F.lit("bad")).otherwise(F.lit("short")))
            .when(b["stop_share"] >= STOPWORDS_HIGH,
                  F.when(b["length"] > LENGTH_HIGH, F.lit("good")).otherwise(F.lit("near-good")))
            .when(b["stop_share"] >= STOPWORDS_LOW, F.lit("near-good"))
            .otherwise(F.lit("bad")))


# Classes as letters, so that a page's classes are one short string.
LETTERS = {"good": "g", "bad": "b", "short": "s", "near-good": "n"}


def _letter(name: Column) -> Column:
    return F.when(name == "near-good", F.lit("n")).otherwise(F.substring(name, 1, 1))


def _name(letter: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, own in LETTERS.items():
        out = F.when(letter == own, F.lit(name)).otherwise(out)
    return out


def settled(classes: Column, undecided: str, settle) -> Column:
    """Replaces ``undecided`` letters between good and bad blocks, in time linear in the page.

    The string is cut before each good or bad block; page edges count as bad.
    ``settle`` gets the letters between two such blocks, and these two.
    """
    parts = F.regexp_extract_all(F.concat(F.lit("b"), classes), F.lit(f"[gb][{undecided}]*"), 0)
    first = lambda part: F.substring(part, 1, 1)
    after = F.concat(F.slice(F.transform(parts, first), 2, F.greatest(F.size(parts) - 1, F.lit(0))), F.array(F.lit("b")))
    new = F.zip_with(parts, after, lambda part, right: F.concat(
        first(part), settle(F.substr(part, F.lit(2)), first(part), right)))
    return F.substr(F.array_join(new, ""), F.lit(2))


def _settle_short(between: Column, left: Column, right: Column) -> Column:
    """Shorts are good between good blocks and bad between bad ones; else good if a near-good lies on the bad side."""
    leading_bad = lambda letters: F.translate(F.regexp_replace(letters, r"\Gs", "b"), "s", "g")
    return (F.when(left == right, F.replace(between, F.lit("s"), left))
            .when(left == "b", leading_bad(between)).otherwise(F.reverse(leading_bad(F.reverse(between)))))


def _settle_near_good(between: Column, left: Column, right: Column) -> Column:
    """Near-goods are bad between bad blocks, else good."""
    return F.when((left == "b") & (right == "b"), F.translate(between, "n", "b")).otherwise(F.translate(between, "n", "g"))


def _good_follows(i: Column) -> Column:
    """True if a good block follows place ``i`` (from 0) with at most 200 characters of blocks in between.

    Reads the letters in ``__c`` and the lengths in ``__b``. Blocks have a
    character at least, which bounds how many are looked at.
    """
    steps = F.sequence(F.lit(1), F.lit(MAX_HEADING_DISTANCE + 1))
    start = F.struct(F.lit(0).alias("dist"), F.lit(False).alias("found"))
    return F.aggregate(steps, start, lambda acc, k: F.struct(
        (acc["dist"] + F.coalesce(F.get("__b", i + k)["b"]["length"], F.lit(0))).alias("dist"),
        (acc["found"] | ((acc["dist"] <= MAX_HEADING_DISTANCE) & F.get("__c", i + k).eqNullSafe("g"))).alias("found")))["found"]


def with_blocks(pages: DataFrame, stop_list: list[str], html_col: str = "text") -> DataFrame:
    """Adds ``blocks``: each block with its ``cf_class`` and final ``class``.

    All stages are linear in the number of blocks. Columns that lambdas look
    elements up in must be named more than once in their projection: Spark
    merges it with the one before otherwise, and computes the whole array for
    every element.
    """
    df = pages.withColumn("__b", F.transform(blocks(F.col(html_col), stop_list), lambda b: F.struct(
        b.alias("b"), context_free_class(b).alias("cf_class"))))
    df = df.withColumn("__c", F.transform("__b", lambda x: _letter(x["cf_class"])))
    # Short headings followed closely by a good block become near-good.
    near = F.transform("__b", lambda x, i: F.when(
        x["b"]["heading"] & (F.get("__c", i) == "s") & _good_follows(i), F.lit("n")).otherwise(F.get("__c", i)))
    df = df.withColumn("__s", F.array_join(near, ""))
    df = df.withColumn("__s", settled(F.col("__s"), "sn", _settle_short))
    df = df.withColumn("__s", settled(F.col("__s"), "n", _settle_near_good))
    df = df.withColumn("__c", F.filter(F.split("__s", ""), lambda c: c != ""))
    # Headings that only their neighbours made bad are good if a good block follows closely.
    final = F.transform("__b", lambda x, i: F.when(
        x["b"]["heading"] & (F.get("__c", i) == "b") & (x["cf_class"] != "bad") & _good_follows(i), F.lit("g")).otherwise(
        F.get("__c", i)))
    out = F.zip_with("__b", final, lambda x, c: F.struct(x["b"].alias("b"), x["cf_class"].alias("cf_class"), _name(c).alias("class")))
    return df.withColumn("blocks", out).drop("__b", "__c", "__s")


def main_text(classified: Column) -> Column:
    """Good blocks joined with one space; ``''`` when none."""
    return F.array_join(F.transform(F.filter(classified, lambda x: x["class"] == "good"),
                                    lambda x: x["b"]["text"]), " ")
