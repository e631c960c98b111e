"""Column expressions for raw HTML: titles, entity decoding, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts, styles and comments may hold markup (even "</p>" or "<title>")
# that is not part of the page text.
HIDDEN_MARKUP = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"

# The first <title> element, tag in any case; its inner text is group 1.
TITLE_ELEMENT = r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>"

# Page titles that mark an error page instead of an article (exact match).
ERROR_TITLES = ("", "Error Page", "403 -Forbidden")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_hidden(html: Column | str) -> Column:
    """Removes scripts, styles and comments."""
    return F.regexp_replace(_col(html), HIDDEN_MARKUP, " ")


def decode_entities(text: Column | str) -> Column:
    """Decodes named (``&amp;``, ``&middot;``) and numeric (``&#39;``) HTML entities."""
    c = _col(text)
    decoded = F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                              F.lit("unescapeHtml4"), F.replace(c, F.lit("&apos;"), F.lit("'")))
    return F.when(c.isNotNull(), decoded)


def collapse_space(text: Column | str) -> Column:
    """Runs of Unicode white space become one space; ends are trimmed."""
    return F.trim(F.regexp_replace(_col(text), r"(?U)\s+", " "))


def page_title(html: Column | str) -> Column:
    """Inner text of the first ``<title>`` outside scripts and comments.

    Entities are decoded and white space collapsed; ``''`` when there is no
    title or no HTML.
    """
    inner = F.regexp_extract(strip_hidden(html), TITLE_ELEMENT, 1)
    return F.coalesce(collapse_space(decode_entities(inner)), F.lit(""))


def is_error_title(title: Column | str, titles: tuple[str, ...] = ERROR_TITLES) -> Column:
    """True when the title exactly equals one of ``titles`` (case-sensitive, untrimmed)."""
    return _col(title).isin(list(titles))
