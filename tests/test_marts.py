"""Marts and reports on a small listings table worked out by hand."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from hirelens.operators import marts as M
from hirelens.operators import reports as R
from hirelens.operators.matching import match_skills, tag_listings
from hirelens.operators.staging import stage_listings
from hirelens.sources.tables import LISTINGS_SCHEMA

D = dt.date
LISTINGS = [
    ("a", "t", None, "eng", D(2024, 3, 11), None, None, "$100k - $140k", "Python and SQL, more python", None),
    ("b", "t", None, "eng", D(2024, 3, 17), None, None, "USD 90,000", "sql, PYTHON, dbt", None),
    ("c", "t", None, "eng", D(2024, 3, 18), None, None, "$50 kicker", "JavaScript, MySQL, C# only", None),
    ("d", "t", None, "eng", None, None, None, "competitive", "dbt and SQL", None),
    ("e", "t", None, "eng", D(2024, 3, 18), None, None, None, None, None),
]
LEXICON = [("Python", "language"), ("SQL", "language"), ("dbt", "transformation"), ("Java", "language"), ("C#", "language")]


@pytest.fixture(scope="module")
def facts(spark):
    staged = stage_listings(spark.createDataFrame(LISTINGS, LISTINGS_SCHEMA))
    lexicon = spark.createDataFrame(LEXICON, "skill string, category string")
    return staged, lexicon, M.listing_facts(staged, lexicon).cache()


def test_mentions(facts):
    staged, lexicon, _ = facts
    got = sorted((r["listing_id"], r["skill"]) for r in match_skills(staged, lexicon).collect())
    assert got == [("a", "Python"), ("a", "SQL"), ("b", "Python"), ("b", "SQL"), ("b", "dbt"), ("d", "SQL"), ("d", "dbt")]


def test_frequency_and_weeks(facts):
    _, _, f = facts
    freq = {r["skill"]: (r["listing_count"], r["first_seen"], r["last_seen"]) for r in M.skill_frequency(f).collect()}
    assert freq == {
        "SQL": (3, D(2024, 3, 11), D(2024, 3, 17)),
        "Python": (2, D(2024, 3, 11), D(2024, 3, 17)),
        "dbt": (2, D(2024, 3, 17), D(2024, 3, 17)),
    }
    weeks = {(r["week_start"], r["skill"]): r["listing_count"] for r in M.weekly_trends(f).collect()}
    assert weeks == {
        (D(2024, 3, 11), "Python"): 2,
        (D(2024, 3, 11), "SQL"): 2,
        (D(2024, 3, 11), "dbt"): 1,
        (None, "SQL"): 1,
        (None, "dbt"): 1,
    }


def test_hiring(facts):
    staged, _, _ = facts
    got = {r["week_start"]: r["listing_count"] for r in M.category_hiring(staged).collect()}
    assert got == {D(2024, 3, 11): 2, D(2024, 3, 18): 2}


def test_pairs(facts):
    _, _, f = facts
    pairs = M.skill_pairs(f)
    got = {(r["skill_a"], r["skill_b"]): r["cooccurrence_count"] for r in M.skill_cooccurrence(pairs).collect()}
    assert got == {("Python", "SQL"): 2, ("SQL", "dbt"): 2}


def test_salary(facts):
    _, _, f = facts
    cov = M.salary_coverage(f).first()
    assert (cov["total_listings"], cov["listings_with_salary"], cov["coverage_pct"]) == (5, 3, Decimal("60.00"))
    got = {r["skill"]: (r["min_salary"], r["avg_salary"], r["max_salary"], r["coverage_pct"]) for r in M.skill_salary(f).collect()}
    assert got["Python"] == (Decimal("90000"), Decimal("105000.00"), Decimal("140000"), Decimal("60.00"))
    assert got["SQL"] == got["Python"]
    assert got["dbt"] == (Decimal("90000"), Decimal("90000.00"), Decimal("90000"), Decimal("60.00"))
    listing = {r["listing_id"]: r["salary_avg"] for r in M.listing_salary(f).collect()}
    assert listing == {"a": Decimal("120000.000000"), "b": Decimal("90000.000000"), "c": Decimal("50000.000000")}


def test_lexicon_size_does_not_change_matches(spark):
    texts = ["GoSQL Go SQL", "Go\u0307SQL and C#9, C# or .NET", "naïve A/B testing; a/b  testing", None, ""]
    listings = spark.createDataFrame(list(enumerate(texts)), "id int, description_raw string")
    shared = [("SQL", "x"), ("Go", None), ("C#", "x"), (".NET", "x"), ("A/B testing", "x"), ("NAÏVE", "x")]
    for boundary, expected in (
        ("word", {(0, "SQL"), (0, "Go"), (1, "SQL"), (1, "Go"), (2, "A/B testing"), (2, "NAÏVE")}),
        ("symbol", {(0, "SQL"), (0, "Go"), (1, "SQL"), (1, "Go"), (1, "C#"), (1, ".NET"), (2, "A/B testing"), (2, "NAÏVE")}),
    ):
        for size in (0, 257, 10_000):
            terms = shared + [(f"term{n}", "filler") for n in range(size)]
            tagged = tag_listings(listings, spark.createDataFrame(terms, "skill string, category string"), boundary)
            assert {(row.id, m.skill) for row in tagged.collect() for m in row.skills} == expected


def test_mean_pay_is_rounded_once(spark):
    # Two listings with means 0.01 and 0.02, one with 0.015: the mean is exactly half a cent.
    pay = [("a", "0.01"), ("b", "0.02"), ("c", "0.01 0.02"), ("d", "1 1 2"), ("e", "1"), ("f", "0.0099 0.0101 0.01")]
    skills = {"a": "x", "b": "x", "c": "x", "d": "y", "e": "y", "f": "z"}
    rows = [(i, "t", None, "c", None, None, None, p, skills[i], None) for i, p in pay]
    staged = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    lexicon = spark.createDataFrame([("x", None), ("y", None), ("z", None)], "skill string, category string")
    found = M.skill_salary(M.listing_facts(staged, lexicon))
    assert {r.skill: str(r.avg_salary) for r in found.collect()} == {"x": "0.02", "y": "1.17", "z": "0.01"}


def test_mean_pay_is_exact_for_any_number_of_amounts(spark):
    """Made-up pay with 1 to 200 amounts per listing, against exact fractions."""
    pick, pay = random.Random(2), [("level", n, Decimal(120_000 * n)) for n in range(1, 101)]
    for group in range(40):
        for _ in range(pick.choice([1, 2, 5, 80])):
            total = Decimal(pick.randrange(10 ** pick.randint(1, 9))).scaleb(-pick.randint(0, 4))
            pay.append((f"g{group}", pick.choice([1, 2, 3, pick.randint(1, 200)]), total))
    listings = spark.createDataFrame(pay, "name string, salary_count int, salary_total decimal(26,4)")
    means = defaultdict(list)
    for name, count, total in pay:
        means[name].append(Fraction(total) / count)
    cents = {name: floor(sum(of) / len(of) * 100 + Fraction(1, 2)) for name, of in means.items()}
    found = {row.name: row.avg_salary for row in M._mean_pay(listings, "name").collect()}
    assert found == {name: Decimal(value).scaleb(-2) for name, value in cents.items()}
    assert found["level"] == 120_000


def test_repeated_lexicon_rows_repeat_mentions(spark):
    listings = spark.createDataFrame([("x", "Python python")], "id string, description_raw string")
    lexicon = spark.createDataFrame([("Python", "language"), ("Python", "language"), (None, "x")], "skill string, category string")
    got = tag_listings(listings, lexicon).first()["skills"]
    assert [tuple(m) for m in got] == [("Python", "language"), ("Python", "language")]


def test_reports_on_trends(spark):
    weeks = [D(2024, 5, 6), D(2024, 5, 13), D(2024, 5, 20)]
    trends = spark.createDataFrame(
        [
            (weeks[0], "Rust", "language", 4),
            (weeks[1], "Airflow", None, 9),
            (weeks[2], "Rust", "language", 6),
            (weeks[2], "Kafka", "streaming", 10),
        ],
        "week_start date, skill string, skill_category string, listing_count bigint",
    )
    top = [(r["rank"], r["skill"], r["total_count"]) for r in R.top_skills(trends, 2).collect()]
    assert top == [(1, "Kafka", 10), (2, "Rust", 10)]
    assert {r["skill"] for r in R.filter_weekly_trends(trends, ["Rust", "kafka"]).collect()} == {"Rust"}
    assert R.trend_series(trends, weeks[1], weeks[2], n=1).first()["skill"] == "Kafka"
    assert R.trend_series(trends, weeks[0], weeks[2], skills=[]).count() == 4
    change = {(r["week_start"], r["skill"]): (r["previous_count"], r["change"]) for r in R.weekly_skill_change(trends).collect()}
    assert len(change) == 9
    assert change[(weeks[1], "Rust")] == (4, -4) and change[(weeks[2], "Airflow")] == (9, -9)
    assert change[(weeks[0], "Kafka")] == (None, None)


def test_cooccurrence_views(spark):
    pairs = spark.createDataFrame(
        [("Airflow", "Rust", 7), ("Kafka", "Rust", 4), ("Ada", "Zig", 1)],
        "skill_a string, skill_b string, cooccurrence_count bigint",
    )
    kept = R.filter_cooccurrence(pairs, 4)
    matrix = {(r["row_skill"], r["col_skill"]): r["cooccurrence_count"] for r in R.cooccurrence_matrix(pairs).collect()}
    assert {cell: n for cell, n in matrix.items() if n} == {
        ("Airflow", "Rust"): 7, ("Rust", "Airflow"): 7, ("Kafka", "Rust"): 4, ("Rust", "Kafka"): 4,
    }
    assert len(matrix) == 9
    assert [tuple(r) for r in R.matrix_axis(kept).orderBy("position").collect()] == [("Airflow", 1), ("Kafka", 2), ("Rust", 3)]
    assert tuple(R.cooccurrence_bounds(pairs).first()) == (1, 7, 2)
    assert tuple(R.cooccurrence_bounds(pairs.limit(0)).first()) == (None, None, None)
    assert [tuple(r) for r in R.cooccurrence_report(pairs).collect()] == [(1, "Airflow", "Rust", 7), (2, "Kafka", "Rust", 4)]
