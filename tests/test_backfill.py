"""Refilled listings and the dashboard over stored marts, on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F
from hirelens.operators import reports as R
from hirelens.plans import mart_jobs

DAY, NOW = dt.datetime(2024, 5, 1), dt.datetime(2024, 7, 1)
READ = "fetch_id long, run_id long, url string, attempt int, fetched_at timestamp_ntz, blocked boolean, date_posted string, salary_raw string, description_raw string"


def listing(i, url, date=None, pay=None, text=None):
    return (i, "t", None, None, date, url, None, pay, text, DAY)


def test_dashboard_reads_stored_marts(spark, small_dir, monkeypatch):
    first = mart_jobs.dashboard_report(spark, small_dir)
    assert {r.tab for r in first.select("tab").distinct().collect()} == {
        "Skill Rankings", "Salary by Skill", "Hiring by Category", "Week-over-Week Trends", "Skill Co-occurrence"
    }
    monkeypatch.setattr(mart_jobs, "build_marts_at", None)  # another range must not build anything
    lo, hi = dt.date(2024, 2, 1), dt.date(2024, 3, 31)
    other = mart_jobs.dashboard_report(spark, small_dir, lo, hi)
    marts = mart_jobs.stored_marts(spark, small_dir)
    for tab, report in {
        "Skill Rankings": R.skill_rankings(marts["mart_skill_frequency"], lo, hi).select("rank", "skill", "listing_count"),
        "Salary by Skill": R.salary_rankings(marts["mart_skill_salary"], lo, hi).select("rank", "skill", "avg_salary"),
        "Skill Co-occurrence": R.cooccurrence_report(marts["mart_skill_cooccurrence"]).select("rank", "skill_a", "cooccurrence_count"),
    }.items():
        rows = other.where(F.col("tab") == tab).select("rank", "name", "value").collect()
        assert sorted(map(tuple, rows)) == sorted(map(tuple, report.collect()))
    hiring = other.where("tab = 'Hiring by Category'").orderBy("rank").collect()
    assert [r.rank for r in hiring] == list(range(1, len(hiring) + 1))
    assert [r.value for r in hiring] == sorted((r.value for r in hiring), reverse=True)
