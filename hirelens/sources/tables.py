"""Declared schemas and scans of the job-board tables.

Tables are Parquet folders or files. Every scan passes an explicit schema so
that a changed file never changes a column's type, and every operator that
follows selects only the columns it needs so that Parquet reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The stored listings table; id is the primary key, id and title are never null.
LISTINGS_SCHEMA = StructType(
    [
        StructField("id", StringType(), False),
        StructField("title", StringType(), False),
        StructField("company", StringType()),
        StructField("category", StringType()),
        StructField("date_posted", DateType()),
        StructField("url", StringType()),
        StructField("location_restriction", StringType()),
        StructField("salary_raw", StringType()),
        StructField("description_raw", StringType()),
        StructField("scraped_at", TimestampNTZType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# Fields a loader may update, in declared order.
LISTING_VALUE_COLUMNS = LISTING_COLUMNS[1:9]

# Parsed listing records as a loader receives them, one batch per committed page.
LISTING_UPDATES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("seq", IntegerType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("id", StringType()),
        StructField("title", StringType()),
        StructField("company", StringType()),
        StructField("category", StringType()),
        StructField("date_posted", StringType()),
        StructField("url", StringType()),
        StructField("location_restriction", StringType()),
        StructField("salary_raw", StringType()),
        StructField("description_raw", StringType()),
    ]
)

LEXICON_SCHEMA = StructType([StructField("skill", StringType()), StructField("category", StringType())])

CATEGORY_SOURCES_SCHEMA = StructType(
    [
        StructField("source_id", LongType()),
        StructField("category", StringType()),
        StructField("slugs", ArrayType(StringType())),
        StructField("max_pages", IntegerType()),
    ]
)

INDEX_PAGES_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_id", LongType()),
        StructField("url", StringType()),
        StructField("category", StringType()),
        StructField("slug", StringType()),
        StructField("page_no", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

DETAIL_PAGES_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_id", LongType()),
        StructField("url", StringType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

PAGE_COLUMNS = ["page_kind", "fetch_id", "run_id", "url", "attempt", "fetched_at", "html"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet scan with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def scan_listings(spark: SparkSession, path: str) -> DataFrame:
    """The stored listings table, every row unchanged, with its declared types."""
    return read_table(spark, path, LISTINGS_SCHEMA)


def scan_listing_updates(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LISTING_UPDATES_SCHEMA)


def load_lexicon(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The skills lexicon exactly as stored: repeats, odd spacing and null categories stay.

    Users extend the lexicon by adding rows, so it may also be a headed CSV file
    (``fmt="csv"``) with the columns ``skill,category``.
    """
    if fmt == "csv":
        return spark.read.schema(LEXICON_SCHEMA).option("header", True).csv(path)
    return read_table(spark, path, LEXICON_SCHEMA)


def scan_category_sources(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CATEGORY_SOURCES_SCHEMA)


def scan_index_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INDEX_PAGES_SCHEMA)


def scan_detail_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, DETAIL_PAGES_SCHEMA)


def scan_pages(index_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Index and detail fetches as one page table, tagged with ``page_kind``."""
    index = index_pages.select(F.lit("index").alias("page_kind"), *PAGE_COLUMNS[1:])
    detail = detail_pages.select(F.lit("detail").alias("page_kind"), *PAGE_COLUMNS[1:])
    return index.unionByName(detail)


def ensure_listings_table(spark: SparkSession, path: str) -> DataFrame:
    """Create the stored listings table when absent; an existing table is left untouched.

    ``mode("ignore")`` writes nothing when the location already holds data, so
    running this twice changes nothing.
    """
    spark.createDataFrame([], LISTINGS_SCHEMA).write.mode("ignore").parquet(path)
    return scan_listings(spark, path)
