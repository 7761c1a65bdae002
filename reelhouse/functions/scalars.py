"""Column builders for the scalar conversions the jobs share.  All are JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799

# Far-future end of the current version of a type-2 dimension row.
OPEN_END = "2100-12-25 05:30:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_tags(tags: str | Column) -> Column:
    """Tag array as one comma-joined string; a NULL array gives '' (NULL elements become '')."""
    return F.coalesce(F.array_join(_col(tags), ",", ""), F.lit(""))


def format_delimited(cols: list[str | Column]) -> Column:
    """Values joined by ',' with no quoting; NULL becomes an empty field."""
    return F.array_join(F.array(*[_col(c).cast("string") for c in cols]), ",", "")


def floor_bucket(value: str | Column, width: int) -> Column:
    """Floor division that rounds toward minus infinity (-1 // 1000 == -1)."""
    exact = _col(value).cast("decimal(20,0)") / F.lit(width)
    return F.floor(exact).cast("long")


def trim_spaces(value: str | Column) -> Column:
    """Remove leading and trailing space characters only."""
    return F.trim(_col(value))


def integer_text(value: str | Column) -> Column:
    """The text as a 64-bit integer: optional sign and decimal digits, spaces around allowed."""
    t = trim_spaces(value)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("long"))


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Largest epoch second that a microsecond timestamp can hold.
MAX_EPOCH_SECONDS = 9223372036854


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds as an instant; out-of-range values give NULL instead of failing."""
    s = _col(seconds)
    return F.when(s.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def epoch_to_datetime(seconds: str | Column) -> Column:
    """Epoch seconds as a zone-free time (seconds after 1970-01-01 00:00:00)."""
    s = _col(seconds)
    return F.when(s.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_add("SECOND", s, epoch_ntz()))


def datetime_to_epoch(value: str | Column) -> Column:
    """Zone-free time to whole epoch seconds; independent of the session time zone."""
    return (_col(value) - epoch_ntz()).cast("long")


def open_end_datetime() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def md5_key(id_col: str | Column, epoch_col: str | Column) -> Column:
    """Surrogate key of a dimension version: lower-case hex MD5 of ``id|start_epoch``."""
    return F.md5(F.concat(_col(id_col).cast("string"), F.lit("|"), _col(epoch_col).cast("string")))
