"""Data-quality checks: null counts and key uniqueness, as report rows.

Each check is one aggregation pass; a report is the union of small rows, so
passing checks appear with 0 failures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared checks of the stored table, staging, mentions and marts:
# (table, column, check).
DECLARED_CHECKS = (
    ("raw_listings", "id", "unique"),
    ("raw_listings", "id", "not_null"),
    ("stg_listings", "id", "unique"),
    ("stg_listings", "id", "not_null"),
    ("stg_listings", "title", "not_null"),
    ("int_listing_skills", "listing_id", "not_null"),
    ("int_listing_skills", "skill", "not_null"),
    ("mart_skill_salary", "skill", "not_null"),
    ("mart_skill_salary", "avg_salary", "not_null"),
    ("mart_skill_salary", "coverage_pct", "not_null"),
    ("mart_industry_hiring", "week_start", "not_null"),
    ("mart_industry_hiring", "category", "not_null"),
    ("mart_industry_hiring", "listing_count", "not_null"),
    ("mart_skill_cooccurrence", "skill_a", "not_null"),
    ("mart_skill_cooccurrence", "skill_b", "not_null"),
    ("mart_skill_cooccurrence", "cooccurrence_count", "not_null"),
    ("mart_weekly_trends", "week_start", "not_null"),
    ("mart_weekly_trends", "skill", "not_null"),
    ("mart_weekly_trends", "listing_count", "not_null"),
    ("mart_skill_frequency", "skill", "not_null"),
    ("mart_skill_frequency", "skill", "unique"),
    ("mart_skill_frequency", "listing_count", "not_null"),
)


def check_not_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, nulls) for each column, from a single pass over the table."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "nulls")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row, ``failures``: distinct non-null values that occur in more than one row."""
    repeated = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def quality_report(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """(table_name, column_name, check, failures) for every check, passing ones with 0.

    Not-null checks of one table share one pass over it.
    """
    parts = []
    not_null: dict[str, list[str]] = {}
    for table, column, check in checks:
        if check == "not_null":
            not_null.setdefault(table, []).append(column)
    for table, cols in not_null.items():
        parts.append(
            check_not_null(tables[table], list(dict.fromkeys(cols))).select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.lit("not_null").alias("check"),
                F.col("nulls").alias("failures"),
            )
        )
    for table, column, check in checks:
        if check == "unique":
            parts.append(
                check_unique(tables[table], column).select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.lit("unique").alias("check"),
                    "failures",
                )
            )
        elif check != "not_null":
            raise ValueError(f"unknown check: {check!r}")
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(mart_name, row_count, is_empty) per table: a build that wrote nothing is flagged."""
    parts = [
        t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("mart_name"), "row_count", (F.col("row_count") == 0).alias("is_empty")
        )
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
