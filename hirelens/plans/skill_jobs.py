"""Jobs that answer what skill demand means: clusters, next skills, trends and lexicon audits.

Each job takes ``(spark, data_dir)`` like those of :mod:`hirelens.plans.listing_jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import demand as D
from hirelens.operators.marts import listing_facts
from hirelens.operators.pay_model import skill_pay_premium as _skill_pay_premium
from hirelens.operators.staging import stage_listings
from hirelens.operators.suggest import suggest_skills as _suggest_skills
from hirelens.sources.tables import load_lexicon, scan_listings, table_path

KNOWN_SKILLS = ["Python", "SQL", "Kubernetes"]
REPORT_LO = dt.date(2024, 4, 1)
REPORT_HI = dt.date(2024, 6, 30)


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Listings with a description, the lexicon, and the facts of both."""
    staged = stage_listings(scan_listings(spark, table_path(data_dir, "raw_listings")))
    described = staged.where(F.col("description_raw").isNotNull())
    lexicon = load_lexicon(spark, table_path(data_dir, "skills"))
    return described, lexicon, listing_facts(described, lexicon)


def skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of skills that listings mention together, linked through their closest companions."""
    described, _, facts = _tables(spark, data_dir)
    return D.skill_clusters(facts, described.agg(F.count("*")).scalar())


def next_skill_to_learn(spark: SparkSession, data_dir: str, known: list[str] | None = None) -> DataFrame:
    """How many more listings each further skill would open to someone who knows ``known``."""
    return D.next_skills(_tables(spark, data_dir)[2], KNOWN_SKILLS if known is None else known)


def rising_skills(spark: SparkSession, data_dir: str, lo=REPORT_LO, hi=REPORT_HI) -> DataFrame:
    """Which skills are rising and which declining: the trend of their weekly share of listings."""
    described, _, facts = _tables(spark, data_dir)
    return D.rising_skills(facts, described, lo, hi)


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lexicon rows can't match, match nothing, repeat or clash."""
    _, lexicon, facts = _tables(spark, data_dir)
    return D.lexicon_audit(facts, lexicon)


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor by which each skill changes pay, with the other skills of a listing held equal."""
    return _skill_pay_premium(_tables(spark, data_dir)[2])


def suggest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that listings use like skills but the lexicon lacks."""
    described, lexicon, _ = _tables(spark, data_dir)
    return _suggest_skills(described, lexicon)
