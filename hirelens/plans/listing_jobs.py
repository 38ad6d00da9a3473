"""Jobs over the stored listings and the skills lexicon.

Each job takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a lazy DataFrame; the caller decides whether to collect,
show or write it. Report parameters default to the standard report window:
the 90 days up to the as-of date 2024-06-30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import marts as M
from hirelens.operators import reports as R
from hirelens.operators.history import job_openings as _job_openings
from hirelens.operators.matching import match_skills as _match_skills
from hirelens.operators.normalize import normalize_listings as _normalize
from hirelens.operators.staging import listings_in_date_range as _in_range
from hirelens.operators.staging import stage_listings as _stage
from hirelens.sources.tables import load_lexicon as _load_lexicon
from hirelens.sources.tables import scan_listings as _scan_listings
from hirelens.sources.tables import table_path

REPORT_LO = dt.date(2024, 4, 1)
REPORT_HI = dt.date(2024, 6, 30)
TREND_SKILLS = ["Python", "SQL", "Kubernetes"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_listings(spark, table_path(data_dir, "raw_listings"))


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_lexicon(spark, table_path(data_dir, "skills"))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(_raw(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str, boundary: str = "word") -> DataFrame:
    return M.listing_facts(_staged(spark, data_dir), _lexicon(spark, data_dir), boundary)


def _pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pay_facts(_staged(spark, data_dir))


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored listing, unchanged, with the declared column types."""
    return _raw(spark, data_dir)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skills lexicon exactly as stored."""
    return _lexicon(spark, data_dir)


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listings with an id and a title."""
    return _staged(spark, data_dir)


def listings_in_date_range(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Staged listings posted in the report window."""
    return _in_range(_staged(spark, data_dir), lo, hi)


def job_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs counted once, however often they are advertised under new ids."""
    return _job_openings(_staged(spark, data_dir))


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged listing's yearly pay range, currency, seniority and regions, read from its texts."""
    return _normalize(_staged(spark, data_dir))


def match_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of lexicon terms in staged descriptions, whole words only."""
    return _match_skills(_staged(spark, data_dir), _lexicon(spark, data_dir))


def match_skills_symbol_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions where terms that start or end with a symbol (C#, .NET) may match."""
    return _match_skills(_staged(spark, data_dir), _lexicon(spark, data_dir), boundary="symbol")


def distinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions without repeats caused by repeated lexicon rows."""
    return M.distinct_mentions(_facts(spark, data_dir))


def skill_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per skill with first and last posting dates."""
    return M.skill_frequency(_facts(spark, data_dir))


def skill_frequency_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Skill frequency with a HyperLogLog++ estimate of distinct listings.

    Each group keeps a fixed-size HyperLogLog++ sketch (relative standard
    deviation ``rsd``) that merges map-side, so memory per group stays constant
    however many listings mention a skill, and repeated ids are not counted twice.
    """
    mentions = M.distinct_mentions(_facts(spark, data_dir))
    return mentions.groupBy("skill", "skill_category").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("approx_listing_count"),
        F.min("date_posted").alias("first_seen"),
        F.max("date_posted").alias("last_seen"),
    )


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per Monday week and skill."""
    return M.weekly_trends(_facts(spark, data_dir))


def weekly_trends_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Weekly trends with a HyperLogLog++ estimate of distinct listings."""
    mentions = M.distinct_mentions(_facts(spark, data_dir)).withColumn(
        "week_start", F.trunc("date_posted", "week")
    )
    return mentions.groupBy("week_start", "skill", "skill_category").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("approx_listing_count")
    )


def skill_trends_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly skill demand split by listing category."""
    return M.skill_trends_by_category(_facts(spark, data_dir))


def salary_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean pay per skill."""
    return M.salary_trends(_facts(spark, data_dir))


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay figures per listing category."""
    return M.salary_by_category(_pay(spark, data_dir))


def category_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per Monday week and listing category."""
    return M.category_hiring(_staged(spark, data_dir))


def company_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per Monday week and company."""
    return M.company_hiring(_staged(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Listings per category over weeks starting in the report window."""
    return R.category_totals(M.category_hiring(_staged(spark, data_dir)), lo, hi)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of distinct skills found together in one listing."""
    return M.skill_pairs(_facts(spark, data_dir))


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per skill pair, pairs seen at least twice."""
    return M.skill_cooccurrence(M.skill_pairs(_facts(spark, data_dir)))


def cooccurrence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest pair count and the default display threshold."""
    return R.cooccurrence_bounds(skill_cooccurrence(spark, data_dir))


def cooccurrence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs at or above the default threshold, largest first."""
    return R.cooccurrence_report(skill_cooccurrence(spark, data_dir))


def mirror_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both orientations of every kept pair."""
    return R.mirror_pairs(skill_cooccurrence(spark, data_dir))


def matrix_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered axis of the co-occurrence matrix."""
    return R.matrix_axis(skill_cooccurrence(spark, data_dir))


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense symmetric co-occurrence matrix in long form."""
    return R.cooccurrence_matrix(skill_cooccurrence(spark, data_dir))


def salary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay number of each staged listing, in order."""
    return M.salary_tokens(_pay(spark, data_dir))


def listing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean and maximum pay value per priced listing."""
    return M.listing_salary(_pay(spark, data_dir))


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged listings whose pay text holds a number."""
    return M.salary_coverage(_pay(spark, data_dir))


def skill_listing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay figures of each priced listing per distinct skill it mentions."""
    return M.skill_listing_salary(_facts(spark, data_dir))


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay by skill with global coverage."""
    return M.skill_salary(_facts(spark, data_dir))


def skill_rankings(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI, k: int = 30) -> DataFrame:
    """Top skills by listing count among skills last seen in the window."""
    return R.skill_rankings(M.skill_frequency(_facts(spark, data_dir)), lo, hi, k)


def salary_rankings(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI, k: int = 30) -> DataFrame:
    """Top skills by mean pay among skills last seen with pay in the window."""
    return R.salary_rankings(M.skill_salary(_facts(spark, data_dir)), lo, hi, k)


def top_skills(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n skills with the largest total weekly count."""
    return R.top_skills(M.weekly_trends(_facts(spark, data_dir)), n)


def trend_series(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Weekly series of the window's top five skills."""
    return R.trend_series(M.weekly_trends(_facts(spark, data_dir)), lo, hi)


def filter_weekly_trends(spark: SparkSession, data_dir: str, skills=None) -> DataFrame:
    """Weekly trend rows of selected skills (Python, SQL, Kubernetes by default)."""
    chosen = TREND_SKILLS if skills is None else skills
    return R.filter_weekly_trends(M.weekly_trends(_facts(spark, data_dir)), chosen)


def skill_options(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Sorted skills present in the window's weekly trends."""
    return R.skill_options(M.weekly_trends(_facts(spark, data_dir)), lo, hi)


def weekly_skill_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change per skill on a gap-free calendar."""
    return R.weekly_skill_change(M.weekly_trends(_facts(spark, data_dir)))
