"""Sources and sinks: crawl frontier, table creation, pay-value overflow."""

from pyspark.sql import functions as F

from hirelens.functions.text import salary_token_texts, salary_token_value
from hirelens.sources.tables import LISTINGS_SCHEMA, ensure_listings_table


def test_ensure_listings_table_creates_once(spark, scratch):
    path = f"{scratch}/listings"
    created = ensure_listings_table(spark, path)
    assert created.count() == 0
    # File scans read every column as nullable; not-null is enforced by validation before writes.
    assert [(f.name, f.dataType) for f in created.schema] == [(f.name, f.dataType) for f in LISTINGS_SCHEMA]
    spark.createDataFrame([("x", "T", None, None, None, None, None, None, None, None)], LISTINGS_SCHEMA).write.mode(
        "append"
    ).parquet(path)
    again = ensure_listings_table(spark, path)
    assert [r["id"] for r in again.collect()] == ["x"]


def test_pay_value_too_large_is_null(spark):
    row = spark.createDataFrame([("Call 12345678901234567890 now, or $95k",)], "s string").select(
        F.transform(salary_token_texts(F.col("s")), salary_token_value).alias("v")
    ).first()
    assert row["v"][0] is None and str(row["v"][1]) == "95000.0000"
