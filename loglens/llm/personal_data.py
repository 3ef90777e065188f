"""Personal data in text, found by expanding anchors.

An Aho-Corasick automaton finds the few characters and words that such data cannot lack:
at-signs, plus signs, digits, address schemes and words that announce an identifier. A
small parser for each kind then grows the span from its anchor and checks it. Text
between anchors is read once, by the automaton alone.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "address", "account")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
#: Words that announce a secret or an account's identifier, in any case.
CUES = ("account", "api key", "api_key", "apikey", "iban", "passport", "passwd", "password", "secret", "ssn", "token", "user id", "user_id")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}$")
#: Web addresses are personal when they name a user before the host or as a home folder.
PERSONAL_ADDRESS = re.compile(r"[^\s/@<>\"']+@[^\s<>\"'/]+(?:/[^\s<>\"']*)?|[A-Za-z0-9.-]+(?::[0-9]+)?/~[^\s<>\"']+")
IDENTIFIER = re.compile(r"(?: ?(?:no\.?|number|is))? ?[:=#]? ?[\"']?([A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3}(?![A-Za-z0-9]))?|[A-Za-z0-9][A-Za-z0-9_-]{7,})")

Span = tuple[int, int, int]


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    found.add_word("://", (":", 3))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def spans(text: str) -> list[Span]:
    """(start, number of the kind, end) of all personal data, in order of start, then kind.

    Matches of one kind never overlap: the leftmost is taken, and one that fails its
    check is passed over whole.
    """
    out: list[Span] = []
    free = [0] * len(KINDS)
    # Bytes lower-case A to Z alone, so places in the text stay the same.
    for last, (sign, length) in anchors().iter(text.encode().lower().decode()):
        at = last - length + 1
        if sign == "0":
            if at >= free[1]:
                if found := IP.match(text, at):
                    free[1] = found.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.groups()):
                        out.append((at, 1, found.end()))
                else:
                    # Starting later in the same digits would fail in the same way.
                    free[1] = DIGITS.match(text, at).end()
            if at >= free[2] and (found := CARD.match(text, at)):
                free[2] = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    out.append((at, 2, found.end()))
        elif sign == "@":
            start = at
            while start > free[0] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                free[0] = found.end()
                out.append((start, 0, found.end()))
        elif sign == "+":
            if at >= free[3] and (found := PHONE.match(text, at)):
                free[3] = found.end()
                if 10 <= sum(map(str.isdigit, found[0])) <= 15:
                    out.append((at, 3, found.end()))
        elif sign == ":":
            scheme = SCHEME.search(text, max(free[4], at - 16), at)
            if scheme and (found := PERSONAL_ADDRESS.match(text, last + 1)):
                free[4] = found.end()
                out.append((scheme.start(), 4, found.end()))
        elif at >= free[5] and not text[at - 1:at].isalnum() and (found := IDENTIFIER.match(text, last + 1)):
            if sum(map(str.isdigit, found[1])) >= 4:
                free[5] = found.end()
                out.append((found.start(1), 5, found.end()))
    return sorted(out)


@F.arrow_udf(SPANS)
def personal_spans(texts: pa.Array) -> pa.Array:
    """All spans of a text by start, then kind; in code points, ends exclusive. Null counts as empty."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans(t.as_py() or "")] for t in texts], kind)


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if (t := x.as_py()) is None else mask(t) for x in texts], pa.string())


def mask(text: str) -> str:
    """The text with each stretch of personal data replaced by the name of its first kind."""
    out, done = [], 0
    for start, kind, end in spans(text):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns, with ``spans``: kind, start and end of each find.

    A text that is null or empty has no spans. The column ``spans`` is replaced if there
    is one; repeated rows stay.
    """
    return docs.withColumn("spans", personal_spans(docs[text_column]))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns, personal data in the text replaced by ``<EMAIL>`` and the like; null stays null."""
    return docs.withColumn(text_column, masked(docs[text_column]))
