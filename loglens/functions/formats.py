"""Text forms of report and ranking lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_line(host: Column | str, n: Column | str) -> Column:
    """``<host> found [<n>]``: a line of the top-10 report."""
    return F.concat(_col(host), F.lit(" found ["), _col(n).cast("string"), F.lit("]"))


def ranking_line(host: Column | str, n: Column | str) -> Column:
    """``(<n>,<host>)``: a line of the full ranking."""
    return F.concat(F.lit("("), _col(n).cast("string"), F.lit(","), _col(host), F.lit(")"))
