"""Reports over the marts: rankings, top skills, trend series and co-occurrence views.

Date filters apply after aggregation: rankings keep all-time counts and filter
on ``last_seen``; weekly reports filter on the Monday a week starts. Ties are
always broken by skill name in binary (code-point) order. Top-k reports sort
and limit in one step, which Spark plans as ``TakeOrderedAndProject`` (a
per-partition top-k, then a merge of k rows per partition).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.staging import filter_date_range


def ranked(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """Sort, keep the first k rows (all when k is None) and number them 1..k."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # A single ordered window: it sees at most k rows after the limit, or a report
    # keyed by lexicon skills (or their pairs), whose size the lexicon bounds.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def skill_rankings(frequency: DataFrame, lo: dt.date | str, hi: dt.date | str, k: int = 30) -> DataFrame:
    """Top skills by all-time listing count among skills last seen in [lo, hi]."""
    order = [
        F.col("listing_count").desc(),
        F.col("skill").asc(),
        F.col("skill_category").asc_nulls_last(),
    ]
    return ranked(filter_date_range(frequency, "last_seen", lo, hi), order, k).select(
        "rank", "skill", "skill_category", "listing_count"
    )


def salary_rankings(salary: DataFrame, lo: dt.date | str, hi: dt.date | str, k: int = 30) -> DataFrame:
    """Top skills by mean pay among skills whose priced listings were last seen in [lo, hi]."""
    order = [
        F.col("avg_salary").desc_nulls_last(),
        F.col("skill").asc(),
        F.col("skill_category").asc_nulls_last(),
    ]
    return ranked(filter_date_range(salary, "last_seen", lo, hi), order, k).select(
        "rank", "skill", "skill_category", "min_salary", "avg_salary", "max_salary", "coverage_pct"
    )


def top_skills(trends: DataFrame, n: int = 5) -> DataFrame:
    """The n skills with the largest summed weekly listing count (categories merged)."""
    totals = trends.groupBy("skill").agg(F.sum("listing_count").alias("total_count"))
    return ranked(totals, [F.col("total_count").desc(), F.col("skill").asc()], n).select(
        "rank", "skill", "total_count"
    )


def filter_weekly_trends(trends: DataFrame, skills: list[str] | None) -> DataFrame:
    """Rows of the chosen skills, matched exactly; an empty selection keeps every row."""
    if not skills:
        return trends
    return trends.where(F.col("skill").isin(list(skills)))


def trend_series(
    trends: DataFrame, lo: dt.date | str, hi: dt.date | str, skills: list[str] | None = None, n: int = 5
) -> DataFrame:
    """Weekly rows in [lo, hi] for the chosen skills, by default the range's top n.

    An empty selection keeps every row.
    """
    in_range = filter_date_range(trends, "week_start", lo, hi)
    if skills is not None:
        return filter_weekly_trends(in_range, skills)
    chosen = top_skills(in_range, n).select("skill")
    # At most n rows: a broadcast semi-join keeps the weekly rows where they are.
    return in_range.join(F.broadcast(chosen), "skill", "left_semi").select(
        "week_start", "skill", "skill_category", "listing_count"
    )


def skill_options(trends: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Distinct skills with a week starting in [lo, hi], numbered in binary order."""
    skills = filter_date_range(trends, "week_start", lo, hi).select("skill").distinct()
    return ranked(skills, [F.col("skill").asc()], None).select("skill", F.col("rank").alias("position"))


def category_totals(hiring: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Listings per category summed over weeks starting inside [lo, hi]."""
    return (
        filter_date_range(hiring, "week_start", lo, hi)
        .groupBy("category")
        .agg(F.sum("listing_count").alias("listing_count"))
    )


def cooccurrence_bounds(pairs: DataFrame) -> DataFrame:
    """One row: least and greatest pair count and the default threshold, max(least, 2)."""
    return pairs.agg(
        F.min("cooccurrence_count").alias("min_count"), F.max("cooccurrence_count").alias("max_count")
    ).select(
        "min_count",
        "max_count",
        F.when(F.col("min_count").isNotNull(), F.greatest("min_count", F.lit(2)))
        .cast("bigint")
        .alias("default_threshold"),
    )


def filter_cooccurrence(pairs: DataFrame, min_count: int | Column) -> DataFrame:
    """Pairs counted at least ``min_count`` times."""
    return pairs.where(F.col("cooccurrence_count") >= min_count)


def cooccurrence_report(pairs: DataFrame, min_count: int | None = None) -> DataFrame:
    """Pairs at or above the threshold (default: the bounds' default), largest first."""
    threshold = (
        cooccurrence_bounds(pairs).select("default_threshold").scalar() if min_count is None else min_count
    )
    order = [F.col("cooccurrence_count").desc(), F.col("skill_a").asc(), F.col("skill_b").asc()]
    return ranked(filter_cooccurrence(pairs, threshold), order, None).select(
        "rank", "skill_a", "skill_b", "cooccurrence_count"
    )


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Both orientations of every pair."""
    forward = pairs.select(
        F.col("skill_a").alias("skill_x"), F.col("skill_b").alias("skill_y"), "cooccurrence_count"
    )
    backward = pairs.select(
        F.col("skill_b").alias("skill_x"), F.col("skill_a").alias("skill_y"), "cooccurrence_count"
    )
    return forward.unionByName(backward)


def matrix_axis(pairs: DataFrame) -> DataFrame:
    """Distinct skills of the pairs, numbered in binary order."""
    skills = pairs.select(F.col("skill_a").alias("skill")).union(pairs.select("skill_b")).distinct()
    return ranked(skills, [F.col("skill").asc()], None).select("skill", F.col("rank").alias("position"))


def cooccurrence_matrix(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Dense symmetric skill-by-skill matrix in long form, zero-filled, zero diagonal.

    The axis is the set of skills of pairs at or above ``min_count``; it holds
    distinct lexicon terms, so only the lexicon decides its size.
    """
    kept = filter_cooccurrence(pairs, min_count)
    skills = kept.select(F.col("skill_a").alias("skill")).union(kept.select("skill_b")).distinct()
    axis = skills.agg(F.array_sort(F.collect_list("skill"))).scalar()
    cells = skills.select(F.col("skill").alias("row_skill"), F.explode(axis).alias("col_skill"))
    values = mirror_pairs(kept).select(
        F.col("skill_x").alias("row_skill"), F.col("skill_y").alias("col_skill"), "cooccurrence_count"
    )
    return cells.join(values, ["row_skill", "col_skill"], "left").select(
        "row_skill", "col_skill", F.coalesce("cooccurrence_count", F.lit(0)).cast("bigint").alias("cooccurrence_count")
    )


def weekly_skill_change(trends: DataFrame) -> DataFrame:
    """Week-over-week change per skill on a gap-free calendar of Mondays.

    The calendar spans the least to the greatest dated week of all skills; a
    skill's missing weeks count 0, and the first calendar week has no
    previous count. Each skill's window holds one row per calendar week, so
    its size is set by the date span, not by the data volume.
    """
    dated = trends.where(F.col("week_start").isNotNull())
    # One scalar subquery for both ends of the calendar.
    span = dated.agg(F.struct(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))).scalar()
    calendar = F.sequence(span.getField("lo"), span.getField("hi"), F.expr("INTERVAL 7 DAYS"))
    keys = dated.select("skill", "skill_category").distinct()
    grid = keys.select("skill", "skill_category", F.explode(calendar).alias("week_start"))
    counts = dated.select(
        F.col("week_start").alias("_w"), F.col("skill").alias("_s"), F.col("skill_category").alias("_c"), "listing_count"
    )
    # A lexicon row may have no category: match categories null-safely.
    on = (
        (grid["week_start"] == counts["_w"])
        & (grid["skill"] == counts["_s"])
        & grid["skill_category"].eqNullSafe(counts["_c"])
    )
    filled = grid.join(counts, on, "left").select(
        "week_start", "skill", "skill_category", F.coalesce("listing_count", F.lit(0)).alias("listing_count")
    )
    by_skill = Window.partitionBy("skill", "skill_category").orderBy("week_start")
    previous = F.lag("listing_count").over(by_skill)
    return filled.select(
        "week_start",
        "skill",
        "skill_category",
        F.col("listing_count").cast("bigint").alias("listing_count"),
        previous.cast("bigint").alias("previous_count"),
        (F.col("listing_count") - previous).cast("bigint").alias("change"),
    )


REPORT_FIELDS = {
    "rank": "int",
    "week_start": "date",
    "name": "string",
    "detail": "string",
    "value": "decimal(20,2)",
    "min_salary": "decimal(20,4)",
    "max_salary": "decimal(20,4)",
    "coverage_pct": "decimal(5,2)",
}


def dashboard(marts: dict[str, DataFrame], lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """The five dashboard tabs for [lo, hi] as one table, from marts by name.

    ``name`` and ``detail`` are the skill and its category, the listing category, or the two skills of
    a pair; ``value`` is a count, for pay the mean. A tab without data has no rows.
    """
    hiring = category_totals(marts["mart_industry_hiring"], lo, hi)
    tabs = {
        "Skill Rankings": skill_rankings(marts["mart_skill_frequency"], lo, hi).selectExpr(
            "rank", "skill AS name", "skill_category AS detail", "listing_count AS value"
        ),
        "Salary by Skill": salary_rankings(marts["mart_skill_salary"], lo, hi).selectExpr(
            "*", "skill AS name", "skill_category AS detail", "avg_salary AS value"
        ),
        "Hiring by Category": ranked(hiring, [F.col("listing_count").desc(), F.col("category").asc()], None).selectExpr(
            "rank", "category AS name", "listing_count AS value"
        ),
        "Week-over-Week Trends": trend_series(marts["mart_weekly_trends"], lo, hi).selectExpr(
            "week_start", "skill AS name", "skill_category AS detail", "listing_count AS value"
        ),
        "Skill Co-occurrence": cooccurrence_report(marts["mart_skill_cooccurrence"]).selectExpr(
            "rank", "skill_a AS name", "skill_b AS detail", "cooccurrence_count AS value"
        ),
    }

    def shaped(tab: str, rows: DataFrame) -> DataFrame:
        fields = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in REPORT_FIELDS.items()]
        return rows.select(F.lit(tab).alias("tab"), *fields)

    return reduce(DataFrame.unionByName, (shaped(tab, rows) for tab, rows in tabs.items()))
