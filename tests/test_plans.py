"""Plan shape: Python only where pages are parsed, no cartesian products, pruned scans."""

import pytest

from hirelens.plans import crawl_jobs, listing_jobs

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The plan with one block per operator, which names the columns that it reads."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job",
    [
        listing_jobs.skill_frequency,
        listing_jobs.weekly_trends,
        listing_jobs.skill_cooccurrence,
        listing_jobs.cooccurrence_matrix,
        listing_jobs.skill_salary,
        listing_jobs.weekly_skill_change,
        listing_jobs.trend_series,
        crawl_jobs.pick_page_attempt,
        crawl_jobs.crawl_run_summary,
    ],
)
def test_no_python_and_no_pairwise_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_descriptions_stay_where_they_are_read(spark, small_dir):
    unlimited = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (listing_jobs.match_skills, listing_jobs.skill_frequency, listing_jobs.skill_salary):
            moved = [line for line in _formatted(job(spark, small_dir)).split("\n\n") if "Exchange" in line.split("\n")[0]]
            assert moved and not any("description_raw" in block or "text#" in block for block in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", unlimited)


def test_page_parsing_is_the_python_step(spark, small_dir):
    assert "MapInPandas" in _plan(crawl_jobs.extract_listing_cards(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(listing_jobs.category_hiring(spark, small_dir))
    assert "description_raw" not in plan and "salary_raw" not in plan
    assert "IsNotNull(category)" in plan


def test_load_leaves_untouched_rows_unshuffled(spark, small_dir):
    import datetime as dt

    from hirelens.operators import merge as G
    from hirelens.sources import tables as T

    stored = T.scan_listings(spark, f"{small_dir}/raw_listings.parquet")
    valid, _ = G.reject_invalid(T.scan_listing_updates(spark, f"{small_dir}/listing_updates.parquet"))
    plan = _plan(G.upsert_touched(stored, valid, dt.datetime(2024, 7, 1)))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
