"""Jobs over stored crawl fetches: frontier, blocked pages, attempts, cards and details.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import listing_key, salary_line
from hirelens.operators import crawl as C
from hirelens.operators import extract as X
from hirelens.operators import history as H
from hirelens.sources import tables as T
from hirelens.sources.frontier import page_frontier as _page_frontier
from hirelens.sources.storage import run_folder


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scan_index_pages(spark, T.table_path(data_dir, "index_pages"))


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scan_detail_pages(spark, T.table_path(data_dir, "detail_pages"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scan_pages(_index(spark, data_dir), _detail(spark, data_dir))


def _chosen(spark: SparkSession, data_dir: str):
    flags = C.fetch_flags(_pages(spark, data_dir))
    return flags, C.pick_page_attempt(flags)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and detail fetches as one page table."""
    return _pages(spark, data_dir)


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-page URLs the crawl sources expand to."""
    return _page_frontier(T.scan_category_sources(spark, T.table_path(data_dir, "category_sources")))


def flag_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch, flagged when it is a bot-challenge page."""
    return C.flag_blocked_pages(_pages(spark, data_dir))


def pick_page_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch to parse per page kind, run and URL."""
    return _chosen(spark, data_dir)[1]


def extract_legacy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of legacy-layout index pages."""
    return X.extract_legacy_cards(_index(spark, data_dir))


def extract_current_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent cards of current-layout index pages."""
    return X.extract_current_cards(_index(spark, data_dir))


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of every index page, layout chosen per page."""
    return X.extract_listing_cards(_index(spark, data_dir))


def card_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age labels of current-layout cards as days, dates and the seven-day flag."""
    return X.card_ages(X.card_containers(_index(spark, data_dir))).select(
        "fetch_id", "card_no", "age_label", "age_days", "date_posted", "kept"
    )


def read_once(pages: DataFrame) -> DataFrame:
    """Keep the compact rows of parsed pages, so that later steps don't parse the pages again."""
    folder = run_folder(pages.sparkSession, "pages_read")
    pages.write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def _chosen_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    index_read = read_once(X.read_index_pages(_index(spark, data_dir)))
    chosen = C.pick_page_attempt(C.flags_of_read_pages(index_read=index_read))
    meta = index_read.select("fetch_id", "run_id", "category", "slug", "page_no", "fetched_at")
    return C.chosen_index_pages(meta, chosen, X.cards_of_read_pages(index_read))


def stop_at_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen index pages before each slug's first empty page."""
    return C.stop_at_empty_page(_chosen_index_pages(spark, data_dir))


def card_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards per run, category, slug and page with rollup subtotals."""
    return C.card_load_counts(_chosen_index_pages(spark, data_dir))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each ad stayed on the board over all crawl runs, and whether it is still there."""
    pages = read_once(X.listed_ids(X.read_index_pages(_index(spark, data_dir))))
    chosen = C.pick_page_attempt(C.flags_of_read_pages(index_read=pages))
    return H.listing_lifetimes(pages.join(chosen, "fetch_id", "left_semi"))


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, blocked fetches and unrecovered pages per crawl run."""
    flags, chosen = _chosen(spark, data_dir)
    return C.crawl_run_summary(flags, chosen)


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description, posting date and pay line per detail fetch."""
    return X.extract_details(_detail(spark, data_dir))


def latest_detail_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest chosen detail extraction per URL."""
    detail_read = read_once(X.read_detail_pages(_detail(spark, data_dir)))
    flags = C.flags_of_read_pages(detail_read=detail_read)
    return C.latest_detail_per_url(flags, C.pick_page_attempt(flags), detail_read)


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled cards with the detail page of their URL from the same run."""
    index_read = read_once(X.read_index_pages(_index(spark, data_dir)))
    detail_read = read_once(X.read_detail_pages(_detail(spark, data_dir), keep_flagged=True))
    return C.crawl_listings(index_read, detail_read, X.cards_of_read_pages(index_read))


def listing_key_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing key derived from each stored listing's URL, and whether it equals the id."""
    raw = T.scan_listings(spark, T.table_path(data_dir, "raw_listings"))
    key = listing_key(F.col("url"))
    return raw.select("id", key.alias("url_key"), (key == F.col("id")).alias("matches_id"))


def salary_line_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay line of each stored listing's description."""
    raw = T.scan_listings(spark, T.table_path(data_dir, "raw_listings"))
    return raw.select("id", salary_line(F.col("description_raw")).alias("salary_line"))
