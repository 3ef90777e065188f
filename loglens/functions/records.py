"""Column expressions for raw access-log lines.

A raw line is split at every comma, with no quoting or escaping, and trailing
empty fields are dropped. Fields are addressed by 0-based index:

``date,record_id,proto,user_id,cell_id,bytes_up,bytes_down,duration_ms,server_ip,server_port,dst_host,dst_param,user_ip[,...]``

Only six of them form a record. Everything here is a built-in Spark
expression, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text whose presence anywhere in a line marks it as a header (case-sensitive).
HEADER_MARKER = "TIME_STAMP"

# 0-based position of each record field in a split line.
FIELD_INDEX = {
    "date": 0,
    "user_id": 3,
    "server_ip": 8,
    "dst_host": 10,
    "dst_param": 11,
    "user_ip": 12,
}

# Column order of a parsed record and of its comma-joined text form.
RECORD_FIELDS = ("date", "server_ip", "user_id", "user_ip", "dst_host", "dst_param")

# A record needs fields 0..12.
MIN_FIELDS = 13

# Validation statuses, in the order the checks apply.
STATUS_HEADER = "header"
STATUS_TOO_SHORT = "too_short"
STATUS_MISSING_USER_IP = "missing_user_ip"
STATUS_BLANK_HOST = "blank_host"
STATUS_OK = "ok"
STATUSES = (STATUS_OK, STATUS_HEADER, STATUS_TOO_SHORT, STATUS_MISSING_USER_IP, STATUS_BLANK_HOST)

# Characters U+0000 to U+0020: a host made only of these counts as blank.
BLANK_CHARS = "".join(chr(code) for code in range(0x21))

# The only date layout that is read as an event time (UTC).
EVENT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split at every comma and drop trailing empty fields.

    Trailing commas are trimmed before splitting, because Spark's ``split``
    keeps trailing empty strings.
    """
    return F.split(F.rtrim(_col(line), F.lit(",")), ",")


def field(fields: Column | str, name: str) -> Column:
    """One named record field of a split line; null when the line is too short."""
    return F.get(_col(fields), FIELD_INDEX[name])


def is_header(line: Column | str) -> Column:
    return _col(line).contains(HEADER_MARKER)


def has_visible_char(text: Column | str) -> Column:
    """True when the text holds a character above U+0020."""
    return F.btrim(_col(text), F.lit(BLANK_CHARS)) != F.lit("")


def line_status(line: Column | str, fields: Column | str) -> Column:
    """The first validation rule a line breaks, or ``ok``."""
    fields = _col(fields)
    n = F.size(fields)
    return (
        F.when(is_header(line), F.lit(STATUS_HEADER))
        .when(n < MIN_FIELDS - 1, F.lit(STATUS_TOO_SHORT))
        .when(n == MIN_FIELDS - 1, F.lit(STATUS_MISSING_USER_IP))
        .when(~has_visible_char(field(fields, "dst_host")), F.lit(STATUS_BLANK_HOST))
        .otherwise(F.lit(STATUS_OK))
    )


def is_valid(line: Column | str, fields: Column | str) -> Column:
    """Same outcome as ``line_status(...) == 'ok'``, as a plain conjunction."""
    fields = _col(fields)
    return (
        ~is_header(line)
        & (F.size(fields) >= MIN_FIELDS)
        & has_visible_char(field(fields, "dst_host"))
    )


def record_text(*cols: Column | str) -> Column:
    """Comma-join record fields, unquoted; a null field becomes an empty string."""
    if not cols:
        cols = RECORD_FIELDS
    return F.concat_ws(",", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def event_time(date: Column | str) -> Column:
    """Timestamp of a ``YYYY-MM-DD HH:MM:SS`` date read as UTC; null for any other text."""
    date = _col(date)
    return F.when(
        date.rlike(EVENT_DATE_PATTERN),
        F.try_to_timestamp(F.concat(date, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def event_day(date: Column | str) -> Column:
    """UTC day of a date that ``event_time`` can read; null for any other text."""
    date = _col(date)
    return F.when(event_time(date).isNotNull(), F.substring(date, 1, 10).try_cast("date"))


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour independently of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
