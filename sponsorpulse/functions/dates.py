"""Calendar helpers.  Days are UTC calendar days, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def utc_day(df: DataFrame, ts_col: str) -> Column:
    """UTC calendar date of a timestamp column of ``df``.

    A zoned timestamp (an instant) is bucketed by whole UTC days of its epoch
    value, so the result does not depend on ``spark.sql.session.timeZone``.  A
    timestamp without zone is taken as UTC wall-clock time.
    """
    col = F.col(ts_col)
    if isinstance(df.schema[ts_col].dataType, T.TimestampNTZType):
        return F.to_date(col)
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(df: DataFrame, ts_col: str, day: dt.date) -> Column:
    """Literal for the first instant of ``day`` in UTC, typed like ``ts_col``.

    Comparing the raw timestamp column with it lets Parquet skip row groups.
    """
    if isinstance(df.schema[ts_col].dataType, T.TimestampNTZType):
        return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def timestamp_format_for_archive(run_ts: dt.datetime) -> str:
    """Run stamp as used in archive file names: ``MMddyyyy_HHmmss`` in UTC."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%m%d%Y_%H%M%S")
