"""Incremental load: batch files landing over time, a late batch and a restart."""

import datetime as dt

from pyspark.sql import functions as F

from hirelens.operators import merge as G
from hirelens.sources.tables import LISTINGS_SCHEMA, LISTING_UPDATES_SCHEMA
from hirelens.streaming.incremental import run_listing_updates_stream

A = dt.datetime(2024, 5, 1)


def _rows(batch, arrived, *items):
    return [(batch, seq, arrived, i, t, c, None, d, None, None, None, None) for seq, (i, t, c, d) in enumerate(items, 1)]


def test_stream_equals_batch_after_restart_and_late_batch(spark, scratch):
    stored = spark.createDataFrame([("x", "Old", "S", None, None, None, None, None, None, A)], LISTINGS_SCHEMA)
    stored_path = f"{scratch}/stored"
    stored.write.parquet(stored_path)
    landing = f"{scratch}/landing"
    b1 = _rows(1, A + dt.timedelta(days=1), ("x", "New", None, "2024-04-01"), ("y", "Y", "C", None))
    b3 = _rows(3, A + dt.timedelta(days=2), ("x", "Newest", None, None), (None, "bad", None, None))
    b2 = _rows(2, A + dt.timedelta(days=5), ("x", "Late", "L", "2024-04-02"), ("z", "Z", None, "n/a"))
    root = f"{scratch}/stream"
    spark.createDataFrame(b1, LISTING_UPDATES_SCHEMA).write.mode("append").parquet(landing)
    spark.createDataFrame(b3, LISTING_UPDATES_SCHEMA).write.mode("append").parquet(landing)
    first, _ = run_listing_updates_stream(spark, landing, stored_path, root)
    assert {r["id"] for r in first.collect()} == {"x", "y"}
    # The late batch (older ids than batch 3) lands after a restart.
    spark.createDataFrame(b2, LISTING_UPDATES_SCHEMA).write.mode("append").parquet(landing)
    streamed, _ = run_listing_updates_stream(spark, landing, stored_path, root)
    again, _ = run_listing_updates_stream(spark, landing, stored_path, root)

    updates = spark.createDataFrame(b1 + b2 + b3, LISTING_UPDATES_SCHEMA)
    valid, _ = G.reject_invalid(updates)
    batch = G.registers_to_listings(
        G.merge_registers(G.versioned_table(stored), G.versioned_updates(valid, F.col("arrived_at")))
    )
    expected = sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, streamed.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected
    x = {r["id"]: r for r in streamed.collect()}["x"]
    assert (x["title"], x["company"], str(x["date_posted"])) == ("Newest", "L", "2024-04-02")
    assert x["scraped_at"] == A + dt.timedelta(days=5)


def test_a_backlog_of_many_files_is_merged_in_a_few_batches(spark, scratch):
    from hirelens.sources.storage import child_folders

    stored = spark.createDataFrame([("x", "Old", None, None, None, None, None, None, None, A)], LISTINGS_SCHEMA)
    stored.write.parquet(f"{scratch}/stored")
    rows = [row for n in range(16) for row in _rows(n, A + dt.timedelta(hours=n), ("x", f"New {n}", None, None), (f"y{n}", "Y", None, None))]
    updates = spark.createDataFrame(rows, LISTING_UPDATES_SCHEMA)
    updates.repartitionByRange(16, "batch_id").write.parquet(f"{scratch}/landing")
    found, _ = run_listing_updates_stream(spark, f"{scratch}/landing", f"{scratch}/stored", f"{scratch}/s")
    assert {r.id: r.title for r in found.collect()} == {"x": "New 15"} | {f"y{n}": "Y" for n in range(16)}
    assert 2 <= len(child_folders(spark, f"{scratch}/s/quarantine")) <= 6


def test_a_small_batch_is_merged_in_few_tasks(spark, scratch):
    from hirelens.streaming.listing_store import ListingStore

    stored = spark.createDataFrame([("x", "Old", None, None, None, None, None, None, None, A)], LISTINGS_SCHEMA)
    stored.write.parquet(f"{scratch}/stored")
    updates = spark.createDataFrame(_rows(1, A, ("x", "New", None, None), ("y", "Y", None, None)), LISTING_UPDATES_SCHEMA)
    updates.coalesce(1).write.parquet(f"{scratch}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        store = ListingStore(spark, f"{scratch}/s", f"{scratch}/stored")
        stream = spark.readStream.schema(LISTING_UPDATES_SCHEMA).parquet(f"{scratch}/landing").writeStream
        query = stream.foreachBatch(lambda batch, epoch: store.apply(epoch, batch, F.col("arrived_at"))).trigger(availableNow=True)
        query = query.option("checkpointLocation", f"{scratch}/checkpoint").start()
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    assert {r.id: r.title for r in store.current().collect()} == {"x": "New", "y": "Y"}
    assert jobs and max(stage.numTasks for stage in stages if stage) < 50


def test_crawl_stream_quarantine_reflects_latest_run_view(spark, scratch):
    from hirelens.sources.tables import LISTINGS_SCHEMA
    from hirelens.operators.merge import CARD_ORDER
    from hirelens.streaming.incremental import RegisterTable

    stored = f"{scratch}/stored"
    spark.createDataFrame([], LISTINGS_SCHEMA).write.parquet(stored)
    table = RegisterTable(spark, f"{scratch}/t", stored, CARD_ORDER)
    cols = "run_id long, fetched_at timestamp_ntz, fetch_id long, card_no int, id string, title string, company string, category string, date_posted string, url string, location_restriction string, salary_raw string, description_raw string"
    runs = spark.createDataFrame([(7,)], "run_id long")
    partial = spark.createDataFrame([(7, A, 1, 1, "a", None, None, None, None, None, None, None, None)], cols)
    table.apply_by_run(partial, F.col("fetched_at"), runs)
    assert table.quarantined().count() == 1
    whole = spark.createDataFrame([(7, A, 1, 1, "a", "Title", None, None, "2024-01-01", None, None, None, None)], cols)
    table.apply_by_run(whole, F.col("fetched_at"), runs)
    assert table.quarantined().count() == 0
    assert [r["title"] for r in table.current().collect()] == ["Title"]


def _made_up_updates(pick, batches):
    """Batches of made-up listings that change titles, dates and skills, with refused and repeated rows."""
    for batch in range(batches):
        for seq in range(pick.randint(1, 6)):
            listing = pick.choice("abcdefgh")
            date = pick.choice(["2024-04-01", "2024-04-09", None, "n/a"])
            text = pick.choice(["Python and SQL", "python", "Go", "dbt, Go and SQL", "", None])
            row = (batch, seq, A + dt.timedelta(hours=batch), pick.choice([listing, listing, listing, None]), "t", None, None, date, None, None, None, text)
            yield from [row] * pick.choice([1, 1, 2])


def test_stored_trends_equal_a_full_count_however_batches_arrive(spark, scratch):
    import random

    from hirelens.operators.marts import listing_facts, weekly_trends
    from hirelens.operators.staging import stage_listings
    from hirelens.streaming.listing_store import ListingStore, StoredTrends

    pick = random.Random(4)
    stored = [(i, "t", None, None, dt.date(2024, 4, 3), None, None, None, "SQL", A) for i in "abxy"]
    spark.createDataFrame(stored, LISTINGS_SCHEMA).write.parquet(f"{scratch}/stored")
    lexicon = spark.createDataFrame([("Python", "l"), ("SQL", None), ("Go", "l"), ("dbt", "t")], "skill string, category string")
    rows = list(_made_up_updates(pick, 8))
    valid, _ = G.reject_invalid(spark.createDataFrame(rows, LISTING_UPDATES_SCHEMA))
    merged = G.upsert_listings(spark.createDataFrame(stored, LISTINGS_SCHEMA), valid, A)
    expected = sorted(map(tuple, weekly_trends(listing_facts(stage_listings(merged), lexicon)).collect()), key=repr)
    for name, parts in (("shuffled", 3), ("whole", 1)):
        store = ListingStore(spark, f"{scratch}/{name}", f"{scratch}/stored", buckets=3)
        trends = StoredTrends(store, lexicon)
        pick.shuffle(rows)
        for epoch in range(parts):
            part = spark.createDataFrame(rows[epoch::parts], LISTING_UPDATES_SCHEMA)
            store.apply(epoch, part, F.col("arrived_at"), trends)
            if epoch == 1:  # tried again, as after a lost driver
                store.apply(epoch, part, F.col("arrived_at"), trends)
        assert sorted(map(tuple, trends.current().collect()), key=repr) == expected
        found = store.current().drop("scraped_at")
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, merged.drop("scraped_at").collect()), key=repr)
        # An edited lexicon is counted from the stored listings.
        fewer = StoredTrends(store, lexicon.where("skill <> 'SQL'"))
        assert sorted(map(tuple, fewer.current().collect()), key=repr) == [row for row in expected if row[1] != "SQL"]


def test_trends_job_resumes(spark, scratch):
    from hirelens.streaming.incremental import stream_weekly_trends

    spark.createDataFrame([], LISTINGS_SCHEMA).write.parquet(f"{scratch}/raw_listings.parquet")
    spark.createDataFrame([("Go", None)], "skill string, category string").write.parquet(f"{scratch}/skills.parquet")
    for batch in (1, 2):
        row = (batch, 1, A, f"id{batch}", "t", None, None, "2024-04-02", None, None, None, "Go")
        spark.createDataFrame([row], LISTING_UPDATES_SCHEMA).write.mode("append").parquet(f"{scratch}/listing_updates.parquet")
        for _ in range(2):
            assert [tuple(r) for r in stream_weekly_trends(spark, scratch).collect()] == [(dt.date(2024, 4, 1), "Go", None, batch)]
