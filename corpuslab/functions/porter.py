"""Porter (1980) suffix stripping, as published, without later extensions.

``stem(word)`` works on lowercase words made of the letters a to z. The
Spark entry points are vectorized UDFs that stem each *distinct* word of an
Arrow batch once (and remember some results across batches in the worker).
Arrays of words stay in Arrow's memory; only distinct words become Python objects.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTERS_ONLY = re.compile(r"^[a-z]+$")


def _is_consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":  # a consonant at the start and after a vowel, so every second one of a run is
        first = i
        while first and w[first - 1] == "y":
            first -= 1
        return (first == 0 or w[first - 1] in "aeiou") == ((i - first) % 2 == 0)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m, prev_vowel = 0, False
    for i in range(len(stem)):
        vowel = not _is_consonant(stem, i)
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    if len(w) < 3:
        return False
    n = len(w)
    return (_is_consonant(w, n - 3) and not _is_consonant(w, n - 2)
            and _is_consonant(w, n - 1) and w[-1] not in "wxy")


# Step 2 and 3 suffix maps, in the order they are listed in the paper.
STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
# Step 4 suffixes removed when m > 1 ("ion" also needs a preceding s or t).
STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes):
    best = None
    for entry in suffixes:
        suf = entry[0] if isinstance(entry, tuple) else entry
        if word.endswith(suf) and (best is None or len(suf) > len(best[0] if isinstance(best, tuple) else best)):
            best = entry
    return best


def _step1ab(w: str) -> str:
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]

    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
        return w
    for suf in ("ed", "ing"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if not _has_vowel(stem):
                return w
            w = stem
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _double_consonant(w) and w[-1] not in "lsz":
                return w[:-1]
            if _measure(w) == 1 and _cvc(w):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace(w: str, rules, min_m: int) -> str:
    hit = _longest(w, rules)
    if hit is None:
        return w
    suf, rep = hit
    stem = w[: -len(suf)]
    return stem + rep if _measure(stem) > min_m else w


def _step4(w: str) -> str:
    suf = _longest(w, STEP4)
    if suf is None:
        return w
    stem = w[: -len(suf)]
    if _measure(stem) <= 1:
        return w
    if suf == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of a lowercase a–z word; other strings are returned unchanged."""
    if not word or not LETTERS_ONLY.match(word):
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _replace(w, STEP2, 0)
    w = _replace(w, STEP3, 0)
    w = _step4(w)
    return _step5(w)


_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 200_000


def _stem_cached(word):
    if word is None:
        return None
    hit = _MEMO.get(word)
    if hit is None:
        hit = stem(word)
        if len(_MEMO) < _MEMO_LIMIT:
            _MEMO[word] = hit
    return hit


@F.pandas_udf(T.StringType())
def stem_udf(words: pd.Series) -> pd.Series:
    """Stems a column of words (each distinct word once per batch)."""
    uniq = {w: _stem_cached(w) for w in pd.unique(words.dropna())}
    return words.map(uniq)


@F.arrow_udf(T.ArrayType(T.StringType()))
def stem_arrays_udf(arrays: pa.Array) -> pa.Array:
    """Stems every element of each array (a–z words only; others unchanged)."""
    words = pc.list_flatten(arrays).dictionary_encode()
    stems = pa.array([_stem_cached(word) for word in words.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), stems.take(words.indices), mask=arrays.is_null())
