"""Date expressions.  Sale times are TIMESTAMP_NTZ, so the calendar date of a
sale never depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lower bound used when a load has never run: an empty target or a missing
# or NULL control row reads as this date.
EPOCH_WATERMARK = dt.date(1900, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str) -> Column:
    """Calendar date of a timestamp (NULL stays NULL)."""
    return _col(c).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
