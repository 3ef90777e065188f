"""Column expressions for file paths."""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# A path component that starts with one of these marks a hidden file.
HIDDEN_PREFIX_PATTERN = r"(^|/)[_.]"

_SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hidden(path: Column | str) -> Column:
    """True when any component of a ``/``-separated path starts with ``_`` or ``.``."""
    return _col(path).rlike(HIDDEN_PREFIX_PATTERN)


def percent_decode(path: Column | str) -> Column:
    """Undo URI percent-encoding; a literal ``+`` stays a ``+``."""
    p = _col(path)
    return F.when(F.contains(p, F.lit("%")), F.url_decode(F.replace(p, F.lit("+"), F.lit("%2B")))).otherwise(p)


def as_field(path: Column | str) -> Column:
    """A path as one field of a tab-separated line; ``percent_decode`` undoes it."""
    p = _col(path)
    for c in "%\t\n\r":
        p = F.replace(p, F.lit(c), F.lit(f"%{ord(c):02X}"))
    return p


def strip_scheme(path: Column | str) -> Column:
    """Drop a leading ``scheme:`` or ``scheme://authority`` from a path."""
    return F.regexp_replace(_col(path), _SCHEME_AND_AUTHORITY, "")


def root_prefix(root: str) -> str:
    """The path part of a root directory, as ``strip_scheme`` leaves file paths under it.

    A relative root is resolved by the file system it lies on, as Spark's readers do.
    """
    context = SparkContext._active_spark_context
    path = context._jvm.org.apache.hadoop.fs.Path(root)
    whole = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path)
    return whole.toUri().getPath().rstrip("/") + "/"


def relative_to(path: Column | str, root: str, encoded: bool = False) -> Column:
    """Path of a file relative to ``root``, ``/``-separated and not percent-encoded.

    ``encoded`` says whether the input column is a percent-encoded URI (as
    ``_metadata.file_path`` is) rather than a plain path (as ``binaryFile``'s
    ``path`` is).
    """
    p = _col(path)
    if encoded:
        p = percent_decode(p)
    prefix = root_prefix(root)
    return F.substring(strip_scheme(p), len(prefix) + 1, 1 << 30)
