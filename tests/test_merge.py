"""Batch validation and merging on update rows built here."""

import datetime as dt

from hirelens.operators import merge as G
from hirelens.sources.tables import LISTINGS_SCHEMA, LISTING_UPDATES_SCHEMA

T0 = dt.datetime(2024, 5, 1)
NOW = dt.datetime(2024, 7, 1)


def _stored(spark, rows):
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


def _updates(spark, rows):
    full = [(b, s, T0 + dt.timedelta(days=b), i, t, c, None, d, None, None, p, None) for b, s, i, t, c, d, p in rows]
    return spark.createDataFrame(full, LISTING_UPDATES_SCHEMA)


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_null_never_erases_and_empty_overwrites(spark):
    stored = _stored(spark, [("x", "Title", "A", None, None, None, None, "$1", None, T0), ("y", "Keep", None, None, None, None, None, None, None, T0)])
    batch = _updates(spark, [(1, 1, "x", "Title", "B", None, None), (1, 2, "x", "Title", None, None, None)])
    merged = _by_id(G.upsert_listings(stored, batch, NOW))
    assert (merged["x"]["company"], merged["x"]["salary_raw"], merged["x"]["scraped_at"]) == ("B", "$1", NOW)
    assert merged["y"]["scraped_at"] == T0
    later = _updates(spark, [(2, 1, "x", "Title", "", None, None)])
    again = _by_id(G.upsert_listings(G.upsert_listings(stored, batch, NOW), later, NOW))
    assert (again["x"]["company"], again["x"]["salary_raw"]) == ("", "$1")


def test_merge_is_order_and_split_independent(spark):
    rows = [
        (1, 1, "x", "T1", "A", "2024-01-02", None),
        (2, 5, "x", "T2", None, None, "$5"),
        (2, 5, "x", "T2", None, None, "$5"),
        (3, 1, "z", "Z", "C", " 2024-02-01 ", None),
        (4, 2, "x", None, "D", None, None),
    ]
    stored = _stored(spark, [])
    valid, _ = G.reject_invalid(_updates(spark, rows))
    whole = G.registers_to_listings(G.merge_registers(G.versioned_table(stored), G.versioned_updates(valid, F_ts())))
    late_first = G.merge_registers(G.versioned_table(stored), G.versioned_updates(valid.where("batch_id >= 2"), F_ts()))
    then_old = G.merge_registers(late_first, G.versioned_updates(valid.where("batch_id < 2"), F_ts()))
    replayed = G.merge_registers(then_old, G.versioned_updates(valid.where("batch_id = 2"), F_ts()))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, G.registers_to_listings(replayed).collect()))
    x = _by_id(whole)["x"]
    assert (x["title"], x["company"], x["salary_raw"], str(x["date_posted"])) == ("T2", "A", "$5", "2024-01-02")


def F_ts():
    from pyspark.sql import functions as F

    return F.lit(NOW)


def test_rejection_reasons(spark):
    rows = [
        (1, 1, None, None, None, None, None),
        (1, 2, "a", None, None, None, None),
        (1, 3, "b", "t", None, "2024-02-30", None),
        (1, 4, "c", "t", None, "", None),
        (1, 5, "", "", None, "2024-03-01T00:00:00Z", None),
        (1, 6, "d", "t", None, "03/15/2024", None),
    ]
    _, rejected = G.reject_invalid(_updates(spark, rows))
    got = {r["seq"]: r["reason"] for r in rejected.collect()}
    assert got == {1: "null_id", 2: "null_title", 3: "bad_date", 4: "bad_date", 6: "bad_date"}


def test_collapse_and_unseen(spark):
    rows = [(1, 1, "x", "T1", "A", None, None), (2, 1, "x", None, "B", None, None), (1, 2, "n", "N", None, None, None), (3, 1, None, "T", None, None, None)]
    updates = _updates(spark, rows)
    got = _by_id(G.collapse_updates(updates))
    assert (got["x"]["title"], got["x"]["company"], got["x"]["first_batch_id"], got["x"]["last_batch_id"], got["x"]["updates"]) == ("T1", "B", 1, 2, 2)
    stored = _stored(spark, [("x", "T", None, None, None, None, None, None, None, T0)])
    assert [(r["id"], r["first_batch_id"], r["rows"]) for r in G.unseen_listings(updates, stored).collect()] == [("n", 1, 1)]


def test_touched_only_merge_equals_full_merge(spark):
    stored = _stored(
        spark,
        [("x", "X", "A", None, None, None, None, "$1", None, T0), ("y", "Y", None, None, None, None, None, None, None, T0)],
    )
    valid, _ = G.reject_invalid(_updates(spark, [(1, 1, "x", "X2", None, None, None), (1, 2, "n", "N", "C", "2024-01-01", None)]))
    full = sorted(map(tuple, G.upsert_listings(stored, valid, NOW).collect()), key=repr)
    assert sorted(map(tuple, G.upsert_touched(stored, valid, NOW).collect()), key=repr) == full
