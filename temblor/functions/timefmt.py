"""Time conversions and formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 7231 date, as web frameworks write timestamps in JSON responses.
HTTP_DATE_FORMAT = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"


def http_date(ts: Column) -> Column:
    """A timestamp as an HTTP date in UTC, truncated to whole seconds (session in UTC)."""
    return F.date_format(ts, HTTP_DATE_FORMAT)


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds (truncated)."""
    return F.unix_millis(ts)


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC date of epoch milliseconds (session in UTC)."""
    return F.to_date(F.timestamp_millis(ms))
