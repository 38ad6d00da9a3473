"""Versions, lifetimes and repeated ads against plain Python on made-up listings."""

import datetime as dt
import random
from itertools import groupby

import pytest

from hirelens.operators import history as H
from hirelens.operators.merge import reject_invalid, upsert_listings
from hirelens.sources.tables import LISTING_UPDATES_SCHEMA, LISTING_VALUE_COLUMNS, LISTINGS_SCHEMA

DAY = dt.datetime(2024, 5, 1)


def made_up_tables(spark, seed):
    """Few ids and values, so that batches often repeat, undo or redo a change."""
    pick = random.Random(seed)
    stored = [(f"i{n}", "t0", None, "c0", DAY.date(), None, None, "", None, DAY) for n in range(4)]
    updates = [
        (batch, seq, DAY, pick.choice(["i0", "i1", "i5", "i6", "", None]), pick.choice(["t0", "t1", None]),
         pick.choice([None, "", "x"]), pick.choice([None, "c0"]), pick.choice([None, "2024-05-01", "2024-05-02T08:00:00Z", "15d"]),
         None, None, pick.choice([None, "$1"]), None)
        for batch in pick.sample(range(40), 25) for seq in range(pick.randrange(5))
    ]
    updates += pick.sample(updates, 5)
    return spark.createDataFrame(stored, LISTINGS_SCHEMA), spark.createDataFrame(updates, LISTING_UPDATES_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_versions_match_commits_one_by_one(spark, seed):
    stored, updates = made_up_tables(spark, seed)
    valid, _ = reject_invalid(updates)
    expected = {row[0]: [(None, tuple(row[1:9]))] for row in stored.collect()}
    rows = sorted({tuple(r) for r in valid.collect()}, key=lambda r: r[:2])
    for batch, committed in groupby(rows, key=lambda r: r[0]):
        now = {key: list(found[-1][1]) for key, found in expected.items()}
        for _, _, _, key, *values in committed:
            values[3] = values[3] and dt.date.fromisoformat(values[3][:10])
            before = now.get(key, [None] * 8)
            now[key] = [old if new is None else new for old, new in zip(before, values)]
        for key, values in now.items():
            if key not in expected or expected[key][-1][1] != tuple(values):
                expected.setdefault(key, []).append((batch, tuple(values)))
    wanted = []
    for key, found in expected.items():
        ends = [start for start, _ in found[1:]] + [None]
        wanted += [(key, n, start, end, *values) for n, ((start, values), end) in enumerate(zip(found, ends), 1)]
    versions = H.listing_versions(stored, valid).cache()
    assert sorted(map(tuple, versions.collect()), key=lambda r: r[:2]) == sorted(wanted, key=lambda r: r[:2])

    columns = ["id", *LISTING_VALUE_COLUMNS]
    for batch in (0, 17, 39):
        loaded = upsert_listings(stored, valid.where(f"batch_id <= {batch}"), DAY).select(columns)
        assert sorted(map(repr, H.listings_after_batch(versions, batch).collect())) == sorted(map(repr, loaded.collect()))
    before = H.listings_after_batch(versions, None).collect()
    assert sorted(map(repr, before)) == sorted(map(repr, stored.select(columns).collect()))


@pytest.mark.parametrize("seed", range(4))
def test_lifetimes_match_brute_force(spark, seed):
    pick = random.Random(seed)
    pages = []
    for run in range(6):
        start = DAY + dt.timedelta(pick.choice([0, 7, 14, 21]))
        for slug in pick.sample(["/a", "/b", "/c"], 2):
            for page in range(3):
                ids = pick.sample(["j1", "j2", "j3", "j4", "j5", "j6"], pick.choice([0, 1, 2]))
                pages.append((slug, run, start + dt.timedelta(minutes=page), pick.random() < 0.3, ids))
    latest = {slug: max((at, run) for s, run, at, *_ in pages if s == slug)[1] for slug in {p[0] for p in pages}}
    expected = {}
    for key in {key for p in pages for key in p[4]}:
        shown = [p for p in pages if key in p[4]]
        last_runs = [p for p in pages if p[0] in {s[0] for s in shown} and p[1] == latest[p[0]]]
        listed = True if any(key in p[4] for p in last_runs) else None if any(p[3] and not p[4] for p in last_runs) else False
        times = [p[2] for p in shown]
        expected[key] = (min(times), max(times), len({p[1] for p in shown}), listed)
    schema = "slug string, run_id long, fetched_at timestamp_ntz, blocked boolean, ids array<string>"
    found = H.listing_lifetimes(spark.createDataFrame(pages, schema)).collect()
    assert {r.id: tuple(r)[1:] for r in found} == expected


def test_openings_match_brute_force(spark):
    pick = random.Random(4)
    names, titles = ["Ärger GmbH", " ärger gmbh\t", "Brine", "", " \n", None], ["Dev", "DEV ", "Ops", " "]
    ads = [
        (f"id{n}", pick.choice(titles), pick.choice(names), pick.choice([None] + [DAY.date() + dt.timedelta(d) for d in range(0, 400, 10)]))
        for n in range(250)
    ]
    jobs = {}
    for key, title, company, day in ads:
        if day and company and company.strip() and title.strip():
            jobs.setdefault((company.strip().lower(), title.strip().lower()), []).append((day, key))
    expected = []
    for job, posted in jobs.items():
        opening = []
        for ad in sorted(posted):
            if opening and (ad[0] - opening[-1][0]).days > 30:
                expected.append((*job, opening[0][0], opening[-1][0], len(opening), opening[-1][1]))
                opening = []
            opening.append(ad)
        expected.append((*job, opening[0][0], opening[-1][0], len(opening), opening[-1][1]))
    staged = spark.createDataFrame(ads, "id string, title string, company string, date_posted date")
    assert sorted(map(tuple, H.job_openings(staged).collect())) == sorted(expected)
    assert len(expected) > 10
