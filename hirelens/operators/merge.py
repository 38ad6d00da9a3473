"""Loading parsed listing batches into the stored listings table.

Rows apply in (batch_id, seq) order. For every id and field, the last applied
non-null value wins; null never erases and an empty string does overwrite.

The merge is written as an aggregation of per-field "last writer wins"
registers: each value travels with the (batch_id, seq) version that wrote it,
and ``max_by`` picks the newest. That makes it associative, commutative and
idempotent: applying batches in any grouping, replaying one, or taking a late
batch after newer ones gives the same table. Spark pre-aggregates ``max_by``
map-side, so an id that is rewritten in a third of all batches still costs one
partial row per task before the shuffle on ``id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import ISO_DAY_PATTERN, parse_update_date, py_strip
from hirelens.sources.tables import LISTING_COLUMNS, LISTING_VALUE_COLUMNS


def rejection_reason(updates: DataFrame) -> Column:
    """Why the stored table would refuse a row: null_id, null_title or bad_date (else null).

    A date is good when, stripped of white space, it is an ISO day that
    exists, optionally followed by 'T' and anything. Empty text is bad.
    """
    date_text = F.col("date_posted")
    good_date = date_text.isNull() | (
        py_strip(date_text).rlike(ISO_DAY_PATTERN) & parse_update_date(date_text).isNotNull()
    )
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("title").isNull(), F.lit("null_title"))
        .when(~good_date, F.lit("bad_date"))
    )


def reject_invalid(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into (valid rows, rejected rows with ``reason``)."""
    tagged = updates.withColumn("reason", rejection_reason(updates))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def collapse_updates(updates: DataFrame) -> DataFrame:
    """One row per non-null id: each field's newest non-null value in (batch_id, seq) order.

    Valid or not, every row with an id applies; ``date_posted`` stays text.
    Also reports the first and last batch and the number of rows per id.
    """
    version = F.struct("batch_id", "seq")
    return (
        updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), version)).alias(c) for c in LISTING_VALUE_COLUMNS],
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.count(F.lit(1)).alias("updates"),
        )
    )


BATCH_ORDER = (("batch_id", "bigint"), ("seq", "int"))
# Order in which crawled cards apply to the stored table.
CARD_ORDER = (("run_id", "bigint"), ("fetched_at", "timestamp_ntz"), ("fetch_id", "bigint"), ("card_no", "int"))


def _version(order) -> Column:
    """Version of an update row: tier 1, then its order columns."""
    return F.struct(F.lit(1).alias("tier"), *[F.col(name).cast(t).alias(name) for name, t in order])


def _stored_version(order) -> Column:
    """Version of a value already stored: tier 0, older than every update."""
    return F.struct(F.lit(0).alias("tier"), *[F.lit(None).cast(t).alias(name) for name, t in order])


def versioned_updates(valid: DataFrame, touched_at: Column, order=BATCH_ORDER, keep: tuple = ()) -> DataFrame:
    """Valid update rows in the merge's register form.

    ``order`` lists the (column, type) pairs rows apply by. ``touched_at`` is
    the clock written to ``scraped_at`` of every id a row touches (a run time,
    or the row's arrival time). ``keep`` names columns carried in front.
    """
    version = _version(order)
    cols = []
    for c in LISTING_VALUE_COLUMNS:
        value = parse_update_date(F.col(c)) if c == "date_posted" else F.col(c)
        cols.append(F.struct(F.when(value.isNotNull(), version).alias("v"), value.alias("x")).alias(c))
    return valid.select(
        *keep,
        "id",
        *cols,
        F.lit(None).cast("timestamp_ntz").alias("_base_scraped_at"),
        touched_at.cast("timestamp_ntz").alias("_touched_at"),
    )


def versioned_table(stored: DataFrame, order=BATCH_ORDER) -> DataFrame:
    """The stored table in register form, each value older than any update."""
    version = _stored_version(order)
    cols = [
        F.struct(F.when(F.col(c).isNotNull(), version).alias("v"), F.col(c).alias("x")).alias(c)
        for c in LISTING_VALUE_COLUMNS
    ]
    return stored.select(
        "id",
        *cols,
        F.col("scraped_at").alias("_base_scraped_at"),
        F.lit(None).cast("timestamp_ntz").alias("_touched_at"),
    )


def merge_registers(*tables: DataFrame, keys: tuple = ("id",)) -> DataFrame:
    """Combine register tables by ``keys``: the newest version of each field wins."""
    rows = tables[0]
    for t in tables[1:]:
        rows = rows.unionByName(t)
    return rows.groupBy(*keys).agg(
        *[
            F.struct(F.max(F.col(f"{c}.v")).alias("v"), F.max_by(F.col(f"{c}.x"), F.col(f"{c}.v")).alias("x")).alias(c)
            for c in LISTING_VALUE_COLUMNS
        ],
        F.max("_base_scraped_at").alias("_base_scraped_at"),
        F.max("_touched_at").alias("_touched_at"),
    )


def registers_to_listings(registers: DataFrame) -> DataFrame:
    """The stored-table view of a register table."""
    return registers.select(
        "id",
        *[F.col(f"{c}.x").alias(c) for c in LISTING_VALUE_COLUMNS],
        F.coalesce("_touched_at", "_base_scraped_at").alias("scraped_at"),
    ).select(*LISTING_COLUMNS)


def upsert_listings(stored: DataFrame, valid: DataFrame, now: dt.datetime, order=BATCH_ORDER) -> DataFrame:
    """Merge valid update rows into the stored table.

    New ids are inserted; for known ids the newest non-null value per field
    wins over the stored one. Every id a row touches gets ``scraped_at = now``;
    untouched ids keep theirs.
    """
    merged = merge_registers(versioned_table(stored, order), versioned_updates(valid, F.lit(now), order))
    return registers_to_listings(merged)


def upsert_touched(stored: DataFrame, valid: DataFrame, now: dt.datetime, order=BATCH_ORDER) -> DataFrame:
    """:func:`upsert_listings` that aggregates only the rows a load touches.

    Stored rows that no update names pass through an anti-join, which Spark does where they
    are read whenever the touched ids are few.
    """
    touched = valid.select("id").distinct()
    untouched = stored.join(touched, "id", "left_anti")
    merged = merge_registers(
        versioned_table(stored.join(touched, "id", "left_semi"), order), versioned_updates(valid, F.lit(now), order)
    )
    return untouched.select(*LISTING_COLUMNS).unionByName(registers_to_listings(merged))


def unseen_listings(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Update ids the stored table does not hold, with their first batch and row count.

    Updates are reduced per id first, so the anti-join moves one row per id.
    """
    per_id = (
        updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("rows"))
    )
    return per_id.join(stored.select("id"), "id", "left_anti")


def batch_row_counts(updates: DataFrame) -> DataFrame:
    """Input rows per batch, repeated and invalid rows included."""
    return updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
