"""Full builds: the five marts, their checks, the crawl ingest and the weekly refresh.

Builds write Parquet under a fresh run folder in the shared checkpoint
folder. Skill matching runs once per build: its per-listing facts are written
first and every mart reads them back, which also cuts the lineage a lost
executor would otherwise have to recompute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import crawl as C
from hirelens.operators import extract as X
from hirelens.operators import merge as G
from hirelens.operators import quality as Q
from hirelens.operators.marts import MART_NAMES, listing_facts, marts
from hirelens.operators.matching import mentions_from_tags
from hirelens.operators.reports import dashboard
from hirelens.operators.staging import stage_listings
from hirelens.sources import tables as T
from hirelens.sources.storage import lasting_folder, path_exists, run_folder

REPORT_LO = dt.date(2024, 4, 1)
REPORT_HI = dt.date(2024, 6, 30)

# The default report: top skills last seen in a date window, with all-time counts.
TOP_SKILLS_SQL = """
SELECT skill, skill_category, listing_count, first_seen, last_seen
FROM mart_skill_frequency
WHERE last_seen BETWEEN :lo AND :hi
ORDER BY listing_count DESC, skill, skill_category NULLS LAST
LIMIT 30
"""


def build_marts_at(spark: SparkSession, listings: DataFrame, lexicon: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write staged facts and the five marts under ``out``; return them as read back."""
    staged = stage_listings(listings)
    listing_facts(staged, lexicon).write.parquet(f"{out}/listing_facts")
    facts = spark.read.parquet(f"{out}/listing_facts")
    built = {}
    for name, df in marts(staged, facts).items():
        df.write.parquet(f"{out}/{name}")
        built[name] = spark.read.parquet(f"{out}/{name}")
    built["listing_facts"] = facts
    return built


def _inputs(spark: SparkSession, data_dir: str):
    return (
        T.scan_listings(spark, T.table_path(data_dir, "raw_listings")),
        T.load_lexicon(spark, T.table_path(data_dir, "skills")),
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, tag and write the five marts; report each mart's row count."""
    raw, lexicon = _inputs(spark, data_dir)
    built = build_marts_at(spark, raw, lexicon, run_folder(spark, "marts"))
    return Q.row_counts({n: built[n] for n in MART_NAMES})


def empty_mart_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a build, flag every mart that came out empty."""
    return build_marts(spark, data_dir)


def checks_after_build(listings: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    """The 22 declared checks over the stored table, staging, mentions and marts."""
    facts = built["listing_facts"].select(
        F.col("listing_id").alias("id"), "date_posted", F.col("listing_category").alias("category"), "skills"
    )
    tables = {
        "raw_listings": listings,
        "stg_listings": stage_listings(listings),
        "int_listing_skills": mentions_from_tags(facts),
        **{n: built[n] for n in MART_NAMES},
    }
    return Q.quality_report(tables)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, then run every declared data check (passing ones report 0)."""
    raw, lexicon = _inputs(spark, data_dir)
    built = build_marts_at(spark, raw, lexicon, run_folder(spark, "marts"))
    return checks_after_build(raw, built)


def query_marts(
    spark: SparkSession, data_dir: str, sql: str = TOP_SKILLS_SQL, lo=REPORT_LO, hi=REPORT_HI
) -> DataFrame:
    """Build the marts and run report SQL over them (see :func:`query_built_marts`)."""
    raw, lexicon = _inputs(spark, data_dir)
    folder = run_folder(spark, "marts")
    build_marts_at(spark, raw, lexicon, folder)
    return query_built_marts(spark, folder, sql, lo, hi)


def query_built_marts(spark: SparkSession, folder: str, sql: str = TOP_SKILLS_SQL, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Run report SQL with named ``:lo`` and ``:hi`` over the marts already written to ``folder``."""
    for name in MART_NAMES:
        spark.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)
    return spark.sql(sql, args={"lo": lo, "hi": hi})


def stored_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five marts of a folder of tables, built once and read from storage from then on.

    They are built afresh when the listings or the lexicon have changed since.
    """
    raw, lexicon = _inputs(spark, data_dir)
    written = F.max("_metadata.file_modification_time").cast("string")
    state = [str(tuple(table.agg(F.count("*"), written).first())) for table in (raw, lexicon)]
    built = lasting_folder(spark, "stored_marts", "|".join([data_dir.rstrip("/"), *state]))
    if not path_exists(spark, built):
        folder = run_folder(spark, "marts")
        build_marts_at(spark, raw, lexicon, folder)
        # Noted last: a build that was cut short is never read.
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("overwrite").parquet(built)
    folder = spark.read.parquet(built).first().folder
    return {name: spark.read.parquet(f"{folder}/{name}") for name in MART_NAMES}


def dashboard_report(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """All five dashboard tabs for a date range, read from the stored marts."""
    return dashboard(stored_marts(spark, data_dir), lo, hi)


def ingest_cards(spark: SparkSession, stored_path: str, enriched: DataFrame, out: str) -> DataFrame:
    """Quarantine invalid enriched cards and merge the rest into a new snapshot of the stored table.

    Cards apply in crawl order (run, page fetch time, fetch, card); every id a
    card touches takes its page's fetch time as ``scraped_at``.
    """
    stored = T.ensure_listings_table(spark, stored_path)
    enriched.withColumn("reason", G.rejection_reason(enriched)).write.parquet(f"{out}/cards")
    tagged = spark.read.parquet(f"{out}/cards")
    tagged.where(F.col("reason").isNotNull()).select(
        "run_id", "fetch_id", "card_no", "id", "url", "reason"
    ).write.parquet(f"{out}/quarantine")
    valid = tagged.where(F.col("reason").isNull())
    merged = G.merge_registers(
        G.versioned_table(stored, G.CARD_ORDER), G.versioned_updates(valid, F.col("fetched_at"), G.CARD_ORDER)
    )
    G.registers_to_listings(merged).write.parquet(f"{out}/listings")
    return T.scan_listings(spark, f"{out}/listings")


def read_crawl_once(spark: SparkSession, index_pages: DataFrame, detail_pages: DataFrame, out: str):
    """Read every fetched page once and keep the compact result under ``out``.

    Page bodies are the bulk of a crawl; after this step nothing reads them again.
    """
    X.read_index_pages(index_pages).write.parquet(f"{out}/index_read")
    X.read_detail_pages(detail_pages, keep_flagged=True).write.parquet(f"{out}/detail_read")
    return spark.read.parquet(f"{out}/index_read"), spark.read.parquet(f"{out}/detail_read")


def _crawl_and_merge(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    index_read, detail_read = read_crawl_once(
        spark,
        T.scan_index_pages(spark, T.table_path(data_dir, "index_pages")),
        T.scan_detail_pages(spark, T.table_path(data_dir, "detail_pages")),
        out,
    )
    enriched = C.crawl_listings(index_read, detail_read, X.cards_of_read_pages(index_read))
    return ingest_cards(spark, T.table_path(data_dir, "raw_listings"), enriched, out)


def ingest_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored index and detail pages to cards, enriched, validated and merged into the stored table."""
    return _crawl_and_merge(spark, data_dir, run_folder(spark, "ingest"))


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run: ingest crawled pages, rebuild the marts, run the data checks."""
    out = run_folder(spark, "refresh")
    listings = _crawl_and_merge(spark, data_dir, f"{out}/ingest")
    lexicon = T.load_lexicon(spark, T.table_path(data_dir, "skills"))
    built = build_marts_at(spark, listings, lexicon, f"{out}/marts")
    return checks_after_build(listings, built)
