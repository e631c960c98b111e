"""Finds personal data in texts by expanding anchors.

One Aho-Corasick pass over a text finds the few strings that every kind of
personal data must hold: at-signs, plus signs, digits, schemes and words that
announce an account. A local parser then expands each anchor to the boundaries
of its kind and checks the result. Each parser goes on where its last reading
ended, so that the work is linear in the text however often anchors repeat.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans in the order in which they are listed at equal starts.
KINDS = ("email", "ip", "card", "phone", "url", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
_ADDRESS = re.compile(r"://([^\s\"'<>]*+)")
_ACCOUNT = re.compile(r"(?:[ .]{0,2}(?:number|no|nr))?[ .:=#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){7,16})(?![A-Za-z0-9])")

Spans = Iterator[tuple[int, int]]


def passes_luhn(digits: str) -> bool:
    """True if the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """True if the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


class Reader:
    """Expands the anchors of one kind, in order of their places; ``done`` is where the last reading ended."""

    def __init__(self, parse: Callable[[str, int, int], tuple[int, list[tuple[int, int]]]]):
        self.parse = parse
        self.done = 0

    def read(self, text: str, at: int) -> list[tuple[int, int]]:
        if at < self.done:
            return []
        self.done, spans = self.parse(text, at, self.done)
        return spans


def email(text: str, at: int, done: int) -> tuple[int, list[tuple[int, int]]]:
    """Grows an at-sign to the name before and the host with at least one dot after it."""
    host, start = _HOST.match(text, at), at
    while host and start > done and text[start - 1] in _LOCAL:
        start -= 1
    return (host.end(), [(start, host.end())]) if start < at else (at, [])


def ip(text: str, at: int, done: int) -> tuple[int, list[tuple[int, int]]]:
    """Reads a chain of numbers joined by dots, four at a time; none may exceed 255."""
    chain = _DOTTED.match(text, at)
    parts, starts = chain[0].split("."), [at]
    for part in parts:
        starts.append(starts[-1] + len(part) + 1)
    fits = [len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts]
    return chain.end(), [(starts[i], starts[i + 4] - 1) for i in range(0, len(parts) - 3, 4) if all(fits[i:i + 4])]


def card(text: str, at: int, done: int) -> tuple[int, list[tuple[int, int]]]:
    """Reads digits with single spaces or hyphens between them; 14 to 19 must pass the Luhn check."""
    run = _DIGITS.match(text, at)
    digits = run[0].replace(" ", "").replace("-", "") if len(run[0]) < 40 else ""
    return run.end(), [run.span()] if 14 <= len(digits) <= 19 and passes_luhn(digits) else []


def phone(text: str, at: int, done: int) -> tuple[int, list[tuple[int, int]]]:
    """Reads an international number of 10 to 15 digits after a plus sign."""
    run = _PHONE.match(text, at)
    if not run:
        return at, []
    return run.end(), [run.span()] if 10 <= sum(map(str.isdigit, run[0])) <= 15 else []


def url(text: str, at: int, done: int) -> tuple[int, list[tuple[int, int]]]:
    """Grows ``://`` to a whole address, which counts only if it names a user before its host."""
    address = _ADDRESS.match(text, at)
    scheme = _SCHEME.search(text[max(done, at - 12):at])
    user, sign, _ = re.split("[/?#]", address[1], maxsplit=1)[0].rpartition("@")
    return address.end(), [(at - len(scheme[0]), address.end())] if scheme and user and sign else []


def account(text: str, at: int, done: int) -> tuple[int, list[tuple[int, int]]]:
    """Reads the number that an account word announces: 8 to 17 digits, or an IBAN with right check digits."""
    found = _ACCOUNT.match(text, at)
    if not found:
        return at, []
    number = found[1]
    while number and not number[0].isdigit() and not is_iban(number.replace(" ", "")):
        number = number.rpartition(" ")[0]  # words may follow the last group
    return found.end(), [(found.start(1), found.start(1) + len(number))] if number else []


PARSERS = {"email": email, "ip": ip, "card": card, "phone": phone, "url": url, "account": account}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors: the kinds each may start, and how far before the hit's end parsing begins."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, (("ip", "card"), 0))
    found.add_word("@", (("email",), 0))
    found.add_word("+", (("phone",), 0))
    found.add_word("://", (("url",), 2))
    for cue in ACCOUNT_CUES:
        for word in (cue, cue.upper(), cue.capitalize()):
            found.add_word(word, (("account",), -1))  # right behind the word
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start and then kind."""
    readers = {kind: Reader(parse) for kind, parse in PARSERS.items()}
    found = [(kind, *span) for end, (kinds, back) in anchors().iter(text) for kind in kinds
             for span in readers[kind].read(text, end - back)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def personal_data(text: Column) -> Column:
    """Spans of personal data in ``text``: an array of ``kind``, ``start`` and ``end``; empty for null.

    ``email``, ``ip``, ``card`` and ``phone`` follow fixed patterns and do not
    overlap others of their kind. ``url`` is an address with a user's name or
    password in it, ``account`` a bank account number announced by a word.
    Spans of different kinds may overlap. Texts are read whole.
    """

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text)] for text in texts], dtype=object)

    return run(F.coalesce(text, F.lit("")))
