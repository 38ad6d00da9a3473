"""Skill, hiring, co-occurrence and salary marts.

All marts derive from one narrow pass over staged listings, ``listing_facts``:
per listing its Monday week, its matched lexicon rows and its pay figures. The
stored table's id is unique, so "distinct listings" is a plain row count once a
listing's own mentions are de-duplicated inside its row; pairs come from each
listing's sorted skill set instead of a self-join. The only shuffles left are
the final aggregations, which Spark pre-aggregates map-side, so a skill or pair
that occurs in a third of all listings costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.exact import WHOLE, quotient, whole_part_of_sum
from hirelens.functions.text import salary_token_texts, salary_token_value, week_start
from hirelens.operators.matching import explode_rows, tag_listings

SALARY_VALUE = "decimal(20,4)"


def pay_facts(staged: DataFrame) -> DataFrame:
    """Dates, category and pay figures of each staged listing.

    ``salary_values`` holds the pay values in text order; ``salary_total`` and
    ``salary_count`` keep the mean as an exact fraction.
    """
    values = F.transform(salary_token_texts(F.col("salary_raw")), salary_token_value)
    present = F.filter(F.col("salary_values"), lambda v: v.isNotNull())
    total = F.aggregate(present, F.lit(0).cast("decimal(26,4)"), lambda acc, v: (acc + v).cast("decimal(26,4)"))
    return staged.withColumn("salary_values", values).select(
        F.col("id").alias("listing_id"),
        "date_posted",
        week_start(F.col("date_posted")).alias("week_start"),
        F.col("category").alias("listing_category"),
        *(["skills"] if "skills" in staged.columns else []),
        "salary_values",
        F.array_min(present).alias("salary_min"),
        F.array_max(present).alias("salary_max"),
        total.alias("salary_total"),
        F.size(present).alias("salary_count"),
    )


def listing_facts(staged: DataFrame, lexicon: DataFrame, boundary: str = "word") -> DataFrame:
    """:func:`pay_facts` with ``skills``, the matching lexicon rows (repeats kept), per listing."""
    columns = staged.select("id", "date_posted", "category", "description_raw", "salary_raw")
    return pay_facts(tag_listings(columns, lexicon, boundary))


def _mean_pay(priced: DataFrame, *keys: str, **figures: tuple) -> DataFrame:
    """Mean of the listings' mean pay per group, rounded once (half-up, to cents).

    Listings are first summed by their number of pay values; the few sums of a group are
    divided by those numbers, whole parts apart from rests, so the mean is exact until it is
    rounded. A mean of 10^10 or more does not fit ``decimal(12,2)`` and is null. ``figures``
    are further columns: a name and its (function, column), a minimum or a maximum.
    """
    sums = priced.groupBy(*keys, F.col("salary_count").cast("bigint").alias("n")).agg(
        # Pay values have 4 decimals; sums of them are added up as whole ten-thousandths.
        F.sum((F.col("salary_total") * 10_000).cast(WHOLE)).cast(WHOLE).alias("total"),
        F.count(F.lit(1)).alias("listings"),
        *[function(column).alias(name) for name, (function, column) in figures.items()],
    )
    rest = F.expr("bigint(total % n)")
    groups = sums.groupBy(*keys).agg(
        F.sum(F.expr(quotient("total", "n"))).cast(WHOLE).alias("whole"),
        F.collect_list(F.when(rest > 0, F.struct(rest.alias("rest"), F.col("n")))).alias("fractions"),
        F.sum("listings").alias("priced_listings"),
        *[function(name).alias(name) for name, (function, _) in figures.items()],
    )
    # Cents are hundreds of ten-thousandths; adding half a cent per listing rounds up.
    rounded = groups.withColumn(
        "top", F.expr(f"cast(whole + {whole_part_of_sum('fractions')} + 50 * priced_listings AS {WHOLE})")
    )
    cents = F.expr(quotient("top", "100 * priced_listings")).cast("decimal(20,0)")
    return rounded.withColumn(
        "avg_salary", (cents * F.lit(0.01).cast("decimal(3,2)")).try_cast("decimal(12,2)")
    ).drop("whole", "fractions", "top")


def _distinct_skill_rows(facts: DataFrame, *cols: str) -> DataFrame:
    """One row per listing and distinct (skill, skill_category) it mentions."""
    return explode_rows(facts, F.array_distinct("skills"), "m", *cols).select(*cols, "m.skill", "m.skill_category")


def distinct_mentions(facts: DataFrame) -> DataFrame:
    """Distinct (listing_id, skill, skill_category, date_posted) mentions."""
    return _distinct_skill_rows(facts, "listing_id", "date_posted").select(
        "listing_id", "skill", "skill_category", "date_posted"
    )


def skill_frequency(facts: DataFrame) -> DataFrame:
    """Listings per (skill, skill_category) with first and last posting dates."""
    return (
        _distinct_skill_rows(facts, "date_posted")
        .groupBy("skill", "skill_category")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.min("date_posted").alias("first_seen"),
            F.max("date_posted").alias("last_seen"),
        )
    )


def weekly_trends(facts: DataFrame) -> DataFrame:
    """Listings per Monday week and skill; listings without a date form a null week."""
    return (
        _distinct_skill_rows(facts, "week_start")
        .groupBy("week_start", "skill", "skill_category")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def category_hiring(staged: DataFrame) -> DataFrame:
    """Listings per Monday week and listing category (dated, categorised listings only)."""
    return (
        staged.where(F.col("category").isNotNull() & F.col("date_posted").isNotNull())
        .groupBy(week_start(F.col("date_posted")).alias("week_start"), F.col("category"))
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def company_hiring(staged: DataFrame) -> DataFrame:
    """Listings per Monday week and company (dated listings with a company).

    One recruiter may post a large share of all listings; the count is
    combined map-side, so that company's rows never meet in one task.
    """
    return (
        staged.where(F.col("company").isNotNull() & F.col("date_posted").isNotNull())
        .groupBy(week_start(F.col("date_posted")).alias("week_start"), F.col("company"))
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def _sorted_skill_set(skills: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(skills, lambda m: m["skill"])))


def skill_pairs(facts: DataFrame) -> DataFrame:
    """Each unordered pair of distinct skills of one listing once, ``skill_a < skill_b``.

    Pairs are generated inside the listing's row from its sorted skill set, so
    no self-join or shuffle is needed; a listing holds at most as many skills
    as the lexicon has terms.
    """
    sets = facts.select("listing_id", _sorted_skill_set(F.col("skills")).alias("s"))
    firsts = sets.select("listing_id", "s", F.posexplode_outer("s").alias("i", "skill_a")).where(
        F.col("skill_a").isNotNull()
    )
    later = F.slice(F.col("s"), F.col("i") + 2, F.greatest(F.size("s") - F.col("i") - 1, F.lit(0)))
    return explode_rows(firsts, later, "skill_b", "listing_id", "skill_a")


def skill_cooccurrence(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Listings per skill pair over all time, keeping pairs seen ``min_count`` times or more."""
    return (
        pairs.groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("cooccurrence_count"))
        .where(F.col("cooccurrence_count") >= min_count)
    )


def salary_tokens(facts: DataFrame) -> DataFrame:
    """Every pay value of each listing's pay text, 1-based in text order."""
    return facts.select(
        "listing_id", "date_posted", F.posexplode_outer("salary_values").alias("pos", "salary_value")
    ).where(F.col("pos").isNotNull()).select(
        "listing_id",
        "date_posted",
        (F.col("pos") + 1).cast("int").alias("token_index"),
        "salary_value",
    )


def _listing_mean() -> Column:
    return F.round(F.col("salary_total") / F.col("salary_count").cast("decimal(10,0)"), 6).cast("decimal(26,6)")


def listing_salary(facts: DataFrame) -> DataFrame:
    """Per priced listing: minimum, mean (half-up to 6 places) and maximum pay value."""
    return facts.where(F.size("salary_values") > 0).select(
        "listing_id",
        "date_posted",
        F.col("salary_min").cast(SALARY_VALUE).alias("salary_min"),
        _listing_mean().alias("salary_avg"),
        F.col("salary_max").cast(SALARY_VALUE).alias("salary_max"),
    )


def salary_coverage(facts: DataFrame) -> DataFrame:
    """One row: staged listings, those with a pay number, and the share in percent."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(F.size("salary_values") > 0).alias("listings_with_salary"),
    ).select(
        "total_listings",
        "listings_with_salary",
        F.round(
            F.try_divide(
                F.col("listings_with_salary").cast("decimal(20,0)") * F.lit(100),
                F.col("total_listings").cast("decimal(20,0)"),
            ),
            2,
        )
        .cast("decimal(5,2)")
        .alias("coverage_pct"),
    )


def skill_listing_salary(facts: DataFrame) -> DataFrame:
    """Each priced listing's pay figures with each distinct skill it mentions."""
    priced = facts.where(F.size("salary_values") > 0)
    return _distinct_skill_rows(
        priced, "listing_id", "date_posted", "salary_min", "salary_total", "salary_count", "salary_max"
    ).select(
        "listing_id",
        "skill",
        "skill_category",
        "date_posted",
        F.col("salary_min").cast(SALARY_VALUE).alias("salary_min"),
        _listing_mean().alias("salary_avg"),
        F.col("salary_max").cast(SALARY_VALUE).alias("salary_max"),
    )


def skill_salary(facts: DataFrame) -> DataFrame:
    """Pay by skill: min of minimums, mean of per-listing means, max of maximums.

    Listings weigh equally and the mean is rounded once, half-up, to cents; a
    mean of 10^10 or more does not fit ``decimal(12,2)`` and is null.
    ``coverage_pct`` is the one global value of :func:`salary_coverage`.
    """
    priced = facts.where(F.size("salary_values") > 0)
    coverage = salary_coverage(facts).select("coverage_pct").scalar()
    rows = _distinct_skill_rows(priced, "date_posted", "salary_min", "salary_total", "salary_count", "salary_max")
    return _mean_pay(
        rows,
        "skill",
        "skill_category",
        min_salary=(F.min, "salary_min"),
        max_salary=(F.max, "salary_max"),
        first_seen=(F.min, "date_posted"),
        last_seen=(F.max, "date_posted"),
    ).select(
        "skill",
        "skill_category",
        F.col("min_salary").cast(SALARY_VALUE).alias("min_salary"),
        "avg_salary",
        F.col("max_salary").cast(SALARY_VALUE).alias("max_salary"),
        "first_seen",
        "last_seen",
        coverage.alias("coverage_pct"),
    )


def skill_trends_by_category(facts: DataFrame) -> DataFrame:
    """Listings per Monday week, listing category and skill (dated, categorised listings)."""
    return (
        _distinct_skill_rows(facts, "week_start", "listing_category")
        .where(F.col("week_start").isNotNull() & F.col("listing_category").isNotNull())
        .groupBy("week_start", "listing_category", "skill", "skill_category")
        .agg(F.count(F.lit(1)).alias("listing_count"))
    )


def salary_trends(facts: DataFrame) -> DataFrame:
    """Weekly mean pay per skill: mean of per-listing means (cents, half-up) of dated priced listings."""
    priced = facts.where((F.size("salary_values") > 0) & F.col("week_start").isNotNull())
    rows = _distinct_skill_rows(priced, "week_start", "salary_total", "salary_count")
    return _mean_pay(rows, "week_start", "skill", "skill_category").select(
        "week_start", "skill", "skill_category", "avg_salary", "priced_listings"
    )


def salary_by_category(facts: DataFrame) -> DataFrame:
    """Pay by listing category: min, mean of per-listing means (cents, half-up), max, listings."""
    priced = facts.where((F.size("salary_values") > 0) & F.col("listing_category").isNotNull())
    figures = {"min_salary": (F.min, "salary_min"), "max_salary": (F.max, "salary_max")}
    return _mean_pay(priced, "listing_category", **figures).select(
        "listing_category",
        F.col("min_salary").cast(SALARY_VALUE).alias("min_salary"),
        "avg_salary",
        F.col("max_salary").cast(SALARY_VALUE).alias("max_salary"),
        "priced_listings",
    )


MART_NAMES = (
    "mart_skill_frequency",
    "mart_weekly_trends",
    "mart_industry_hiring",
    "mart_skill_cooccurrence",
    "mart_skill_salary",
)


def marts(staged: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """The five marts by table name, from staged listings and their facts."""
    return {
        "mart_skill_frequency": skill_frequency(facts),
        "mart_weekly_trends": weekly_trends(facts),
        "mart_industry_hiring": category_hiring(staged),
        "mart_skill_cooccurrence": skill_cooccurrence(skill_pairs(facts)),
        "mart_skill_salary": skill_salary(facts),
    }
