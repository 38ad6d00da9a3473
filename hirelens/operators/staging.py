"""Staging: the typed, cleaned view of stored listings and simple filters on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.sources.tables import LISTING_COLUMNS


def stage_listings(raw: DataFrame) -> DataFrame:
    """Stored listings with a non-null id and title; empty strings count as values.

    Columns stay as declared (``date_posted`` a date, ``scraped_at`` a
    timestamp); nothing is trimmed and no row is de-duplicated beyond the
    table's unique id.
    """
    return raw.select(*LISTING_COLUMNS).where(F.col("id").isNotNull() & F.col("title").isNotNull())


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def filter_date_range(df: DataFrame, col: str, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Rows whose ``col`` lies in [lo, hi] inclusive; null dates are out of every range."""
    return df.where(F.col(col).between(_as_date(lo), _as_date(hi)))


def listings_in_date_range(staged: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Staged listings posted within [lo, hi]."""
    return filter_date_range(staged, "date_posted", lo, hi).select("id", "title", "category", "date_posted")
