"""Scalar column functions: names, times, missing values and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.config import LANDING_SUFFIX, TIME_FORMAT, TIME_PATTERN

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_landing_file(file_name: str | Column) -> Column:
    """True for landing document names, ``<city_code>_raw.json``."""
    return _col(file_name).endswith(LANDING_SUFFIX)


def city_code_from_file(file_name: str | Column) -> Column:
    """The file name without its final ``.json`` and with every ``_raw`` removed."""
    stem = F.regexp_replace(_col(file_name), r"\.json$", "")
    return F.replace(stem, F.lit("_raw"), F.lit(""))


def is_document_time(text: str | Column) -> Column:
    """True when the text is a real ``yyyy-MM-ddTHH:mm`` time (no month 13, no 30 February)."""
    t = _col(text)
    return t.isNotNull() & t.rlike(TIME_PATTERN) & F.try_to_timestamp(t, F.lit(TIME_FORMAT)).isNotNull()


def parse_document_time(text: str | Column) -> Column:
    """A document time ``yyyy-MM-ddTHH:mm`` as zoneless UTC, read without any time zone.
    Apply it to times :func:`is_document_time` accepts."""
    return F.to_timestamp_ntz(_col(text), F.lit(TIME_FORMAT))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a datetime, date or ISO text, whatever the session's
    or the process's time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a zoneless timestamp, independent of the session zone."""
    return F.expr(f"timestampdiff(SECOND, {_EPOCH}, {_sql(ts)})")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp: the whole of it, where seconds would round."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {_sql(ts)})")


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def timestamp_text(ts: str | Column) -> Column:
    """The canonical text of a key timestamp, always with its time: ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def resume_date(max_ts: str | Column, default_start: dt.date) -> Column:
    """The day of a high-water mark, or the first day of history when there is none."""
    return F.coalesce(F.to_date(_col(max_ts)), F.lit(default_start))


def format_figure(value: str | Column, unit: str) -> Column:
    """One decimal, a space and the unit; a missing figure reads ``nan``.

    The exact binary value is rounded once, a tie to the even digit, and keeps its sign: 18.25 gives 18.2, 0.35
    (stored just below) 0.3 and -0.04 gives -0.0.
    """
    figure = F.call_function("format_number", nan_to_null(value), F.lit("0.0"))
    return F.concat(F.coalesce(figure, F.lit("nan")), F.lit(" " + unit))
