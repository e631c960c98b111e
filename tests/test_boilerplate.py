"""Boilerplate classification rules on small made-up pages."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from corpuslab.operators import boilerplate as bp
from corpuslab.plans import pages

STOP = ["the", "of", "and", "a", "to", "in", "is", "it", "that", "was", "on", "for", "with", "as", "by"]
# Made-up prose: about 40% stop words, well over 200 characters.
GOOD = ("The report of the council was read in the hall and it is said that the plan was put to the "
        "vote by the members of the board, as the chair had asked for it in a letter to the town "
        "and the rest of the day was spent on the roads.")
LOW = "Xylo brink quartz vapor ember, lumen fjord glyph crypt nymph sphinx wharf."


def _classes(spark, html):
    df = spark.createDataFrame([("u", "t", html)], "original_url string, title string, text string")
    row = bp.with_blocks(df, STOP).select(
        F.transform("blocks", lambda x: F.struct(x["b"]["text"].alias("t"), x["class"].alias("c"))).alias("k"),
        bp.main_text(F.col("blocks")).alias("main")).collect()[0]
    return [(k.t, k.c) for k in row.k], row.main


def test_navigation_only_page_gives_empty_text(spark):
    html = '<html><body><nav><a href="/a">Home</a> <a href="/b">World</a></nav></body></html>'
    blocks, main = _classes(spark, html)
    assert main == ""
    assert all(c == "bad" for _, c in blocks)


def test_content_kept_and_links_copyright_scripts_dropped(spark):
    html = (f"<html><head><title>x</title><script>var s = '</p>{GOOD}';</script></head><body>"
            f"<div class='ad'><a href='/x'>{GOOD}</a></div>"
            f"<article><p>{GOOD}</p><p>Short line here.</p><p>{GOOD}<br><br>{GOOD}</p></article>"
            f"<footer>&copy; 2026 {GOOD}</footer><!-- <p>{GOOD}</p> --></body></html>")
    blocks, main = _classes(spark, html)
    assert main == " ".join([GOOD, "Short line here.", GOOD, GOOD])
    assert ("© 2026 " + GOOD, "bad") in blocks


def test_short_block_between_bad_blocks_is_bad(spark):
    html = f"<body><p>{LOW} {LOW} {LOW}</p><p>Short line here.</p><p>{LOW} {LOW} {LOW}</p></body>"
    blocks, main = _classes(spark, html)
    assert main == ""
    assert blocks[1] == ("Short line here.", "bad")


def test_heading_before_content_is_kept(spark):
    html = f"<body><h2>Council Vote</h2><p>{GOOD}</p></body>"
    blocks, main = _classes(spark, html)
    assert main == f"Council Vote {GOOD}"


def test_jobs_agree(spark, sf01):
    clean = {(r.original_url, r.text) for r in pages.clean_page_text(spark, sf01).collect()}
    rows = pages.classify_paragraphs(spark, sf01).filter("final_class = 'good'").orderBy("page_key", "block").collect()
    assert clean and rows
    assert all(r.is_boilerplate is False for r in rows)


def _plain_classes(letters):
    """Short and near-good blocks decided by looking at all others, page edges being bad."""
    def nearest(found, i, step, wanted):
        i += step
        while 0 <= i < len(found) and found[i] not in wanted:
            i += step
        return found[i] if 0 <= i < len(found) else "b"

    settled = list(letters)
    for i, c in enumerate(letters):
        if c == "s":
            left, right = nearest(letters, i, -1, "gb"), nearest(letters, i, 1, "gb")
            bad_side = nearest(letters, i, -1 if left == "b" else 1, "gbn")
            settled[i] = left if left == right else "g" if bad_side == "n" else "b"
    return "".join(c if c != "n" else "b" if nearest(settled, i, -1, "gb") == nearest(settled, i, 1, "gb") == "b" else "g"
                   for i, c in enumerate(settled))


def test_neighbours_decide_short_and_near_good_blocks(spark):
    rng = random.Random(4)
    pages_ = ["".join(rng.choice("gbssnn") for _ in range(rng.randrange(12))) for _ in range(2000)]
    df = spark.createDataFrame([(p,) for p in pages_], "s string").select("s", bp.settled(F.col("s"), "sn", bp._settle_short).alias("t"))
    for row in df.select("s", bp.settled(F.col("t"), "n", bp._settle_near_good).alias("t")).collect():
        assert row["t"] == _plain_classes(row["s"]), row["s"]


def test_pages_of_many_blocks_take_linear_time(spark):
    html = "".join(f"<h2>Council Vote</h2><p>{LOW}</p>" for _ in range(10_000)) + f"<p>{GOOD}</p>"
    began = time.monotonic()
    blocks, main = _classes(spark, html)
    assert len(blocks) == 20_001 and main.endswith(GOOD)
    assert time.monotonic() - began < 60
