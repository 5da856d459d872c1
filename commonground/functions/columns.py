"""Column expressions used across jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
TWO_POW_32 = 4294967296


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session time zone; null beyond the calendar."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / SECONDS_PER_DAY).try_cast("int"))


def month_index_of(epoch_seconds: str | Column) -> Column:
    """Months since year 0 (year * 12 + month - 1) of the UTC posting time."""
    d = day_of(epoch_seconds)
    return F.year(d) * 12 + F.month(d) - 1


def month_label(month_index: str | Column) -> Column:
    """'YYYY-MM' text of a month index made by :func:`month_index_of`."""
    idx = _col(month_index)
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def month_of(epoch_seconds: str | Column) -> Column:
    """'YYYY-MM' UTC month of an epoch-seconds column."""
    return month_label(month_index_of(epoch_seconds))


def keyed_sample_hash(key: str | Column, seed: int = 42) -> Column:
    """First 32 bits of md5('<seed>:' || key) as an unsigned integer (bigint).

    Hashing the comment id keeps a sample identical on every run and every
    partitioning, and keeps all copies of one id together.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_sample_keep(key: str | Column, fraction: float, seed: int = 42) -> Column:
    """Predicate keeping a row when its keyed hash is below ``fraction * 2^32``.

    Samples are nested: the rows kept at a smaller fraction are kept at every
    larger one. ``fraction >= 1`` keeps every row.
    """
    if fraction >= 1.0:
        return F.lit(True)
    return keyed_sample_hash(key, seed) < F.lit(float(fraction) * TWO_POW_32)


def pair_struct(a: str | Column = "community_a", b: str | Column = "community_b") -> Column:
    """The ``pair`` struct column {community_a, community_b} of an overlap row."""
    return F.struct(_col(a).alias("community_a"), _col(b).alias("community_b"))
