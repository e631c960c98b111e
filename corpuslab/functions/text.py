"""Column expressions for tokenizing and counting text, all JVM-side.

Tokens are, in text order: maximal runs of letters and digits joined
internally by single ``-``, ``.`` or ``'`` characters; ``...``; ``--``; or any
other single character that is not a letter, digit or white space. So
``"Don't pay $3.50..."`` gives ``Don't``, ``pay``, ``$``, ``3.50``, ``...``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word and punctuation tokens (Java regex syntax; \s is ASCII white space, \p{Z} has the other kinds).
# Possessive quantifiers keep long joined words off the matcher's stack.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:[-.'][\p{L}\p{N}]++)*+|\.\.\.|--|[^\p{L}\p{N}\s\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Full Unicode lowercasing without locale rules (``İ`` → ``i̇``, final ``Σ`` → ``ς``)."""
    return F.lower(_col(c))


def strip_space(c: Column | str) -> Column:
    """Removes leading and trailing white space (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def tokens(c: Column | str) -> Column:
    """Ordered array of tokens of a text column; null text gives an empty array."""
    text = _col(c)
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def with_term_counts(df: DataFrame, tokens_col: str, out_col: str = "counts") -> DataFrame:
    """Add ``out_col``: ``array<struct<term string, n long>>``, each distinct token with its count.

    Sorts the token array once and measures runs of equal neighbours, so a
    document is counted inside its own row in O(n log n) with no shuffle.
    Terms come out in ascending code-point order. Intermediate arrays are
    separate projections so that each is computed once per row.
    """
    tmp = [f"__{out_col}_{i}" for i in range(3)]
    s, starts, terms = (F.col(t) for t in tmp)
    staged = df.withColumn(tmp[0], F.sort_array(F.col(tokens_col)))
    n = F.size(s)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(s, 1, F.greatest(n - 1, F.lit(0))))
    staged = staged.withColumn("__is_start", F.zip_with(s, prev, lambda x, y: ~x.eqNullSafe(y)))
    flags = F.col("__is_start")
    staged = staged.withColumn(
        tmp[1],
        F.filter(F.transform(flags, lambda f, i: F.when(f, i).otherwise(-1)), lambda i: i >= 0),
    ).withColumn(
        tmp[2],
        F.filter(F.zip_with(s, flags, lambda x, f: F.when(f, x)), lambda x: x.isNotNull()),
    )
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(n))
    counts = F.zip_with(starts, ends, lambda a, b: (b - a).cast("long"))
    zipped = F.zip_with(terms, counts, lambda t, k: F.struct(t.alias("term"), k.alias("n")))
    empty = F.array().cast("array<struct<term:string,n:bigint>>")
    return (staged.withColumn(out_col, F.when(F.size(terms) > 0, zipped).otherwise(empty))
            .drop(*tmp, "__is_start"))
