"""Column expressions for plain text: tokens and characters.

Tokens follow a split at every single space U+0020: leading and inner empty
tokens count, trailing ones do not; an empty line gives one empty token and a
line of only spaces gives none. Tabs and no-break spaces are not separators.
Characters are Unicode code points, so an emoji is one character and a
combining accent is its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the tokens of a line."""
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(" "))
    only_spaces = (line != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def code_points(text: Column | str) -> Column:
    """Array of the code points of a string; empty for the empty string."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)
