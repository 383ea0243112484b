"""Timestamp literals and intervals that do not depend on the Python process zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(value: dt.datetime | str) -> dt.datetime:
    """A naive UTC datetime from an aware datetime, a naive one (taken as UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def ts_lit(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant (the session zone is UTC)."""
    return F.to_timestamp(F.lit(utc(value).strftime("%Y-%m-%d %H:%M:%S.%f")))


def seconds(n: int | float) -> Column:
    """A day-time interval of ``n`` seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))
