"""Column rules on small rows built here: word matching, pay text, dates, ages, keys."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelens.functions.text import (
    pattern_around_term,
    age_days,
    is_blocked_page,
    listing_key,
    parse_update_date,
    salary_line,
    salary_token_texts,
    salary_token_value,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "term, text, word, symbol",
    [
        ("Java", "We use JavaScript daily", False, False),
        ("Java", "Java and Kotlin", True, True),
        ("SQL", "MySQL only", False, False),
        ("sql", "Strong SQL skills", True, True),
        ("SQL", "sql, PYTHON, dbt", True, True),
        ("C#", "C# only", False, True),
        ("C#", "C#9 in production", False, False),
        ("Node.js", "Node.js services", True, True),
        ("Node.js", "Nodeljs services", False, False),
        (".NET", "We love .NET here", False, True),
        ("Go", "a go-to person", True, True),
        ("R", "R&D team", True, True),
        ("R", "résumé", False, False),
        ("Apache Tarn", "Apache  Tarn", False, False),
        ("Apache Tarn", "apache tarn rocks", True, True),
        ("Kiln CI ", "use Kiln CI - daily", False, True),
        ("Kiln CI ", "Kiln CI is great", False, False),
        ("Python", "python_dev", False, False),
        ("Python", "Ünïcode Python!", True, True),
    ],
)
def test_term_boundaries(spark, term, text, word, symbol):
    df = spark.createDataFrame([(text,)], "d string")
    row = df.select(
        F.regexp_like("d", pattern_around_term(F.lit(term), "word")).alias("w"),
        F.regexp_like("d", pattern_around_term(F.lit(term), "symbol")).alias("s"),
    ).first()
    assert (row["w"], row["s"]) == (word, symbol)


@pytest.mark.parametrize(
    "text, values",
    [
        ("$120-150k", [Decimal("120"), Decimal("150000")]),
        ("401k match", [Decimal("401000")]),
        ("$50 kicker", [Decimal("50000")]),
        ("$1.5M", [Decimal("1.5")]),
        ("USD 90,000", [Decimal("90000")]),
        ("$100k - $140k", [Decimal("100000"), Decimal("140000")]),
        ("competitive", []),
        (None, []),
        ("1.23456k", [Decimal("1234.56")]),
    ],
)
def test_salary_tokens(spark, text, values):
    got = _one(spark, lambda c: F.transform(salary_token_texts(c), salary_token_value), text)
    assert got == values


@pytest.mark.parametrize(
    "description, line",
    [
        ("A fair base pay\n\tBase pay from $61,500 a year \nApply", "Base pay from $61,500 a year"),
        ("OTE USD  ,5", "OTE USD  ,5"),
        ("We quote $7 a unit", "We quote $7 a unit"),
        ("Compensation of 83,000 USD", None),
        ("Salary: € 90k", None),
        ("Pay range $ 120", None),
        ("Payrange usd 70000", "Payrange usd 70000"),
        ("line one\r\nOn-target earnings $200k\r\n", "On-target earnings $200k"),
        (None, None),
    ],
)
def test_salary_line(spark, description, line):
    assert _one(spark, salary_line, description) == line


@pytest.mark.parametrize(
    "label, days",
    [("0d", 0), ("31d", 31), ("23h", 0), ("TODAY", 0), (" just now", 0), ("d", None), ("recently", None), ("2w", None), ("5m", None), ("", None), (None, None)],
)
def test_age_days(spark, label, days):
    assert _one(spark, age_days, label) == days


@pytest.mark.parametrize(
    "text, day",
    [
        ("2024-03-15", dt.date(2024, 3, 15)),
        ("2024-03-15T10:00:00Z", dt.date(2024, 3, 15)),
        (" 2024-04-02 ", dt.date(2024, 4, 2)),
        ("2024-02-30", None),
        ("15d", None),
        ("n/a", None),
        ("03/15/2024", None),
        ("", None),
    ],
)
def test_update_dates(spark, text, day):
    assert _one(spark, parse_update_date, text) == day


@pytest.mark.parametrize(
    "href, key",
    [
        ("/remote-jobs/123-data-engineer", "123-data-engineer"),
        ("/remote-jobs/123-data-engineer/", "123-data-engineer"),
        ("/remote-jobs/9-x?ref=home", "9-x?ref=home"),
        ("plain", "plain"),
        ("", ""),
    ],
)
def test_listing_key(spark, href, key):
    assert _one(spark, listing_key, href) == key


def test_blocked_markers(spark):
    rows = [("<p>Ray ID: 1</p>",), ("footer: array id",), ("<p>Job</p>",), ("JUST A MOMENT...",)]
    got = [r["b"] for r in spark.createDataFrame(rows, "h string").select(is_blocked_page(F.col("h")).alias("b")).collect()]
    assert got == [True, True, False, True]
