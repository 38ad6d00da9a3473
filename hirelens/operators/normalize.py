"""A listing's free text as fields that compare: yearly pay, seniority and regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import salary_token_value

# An amount of pay: not part of a longer number, and not the size of a perk.
AMOUNT = (
    r"(?i)(?<![0-9.,])([0-9][0-9,]*+(?:\.[0-9]++)?+(?:\s*+k\b)?+)"
    r"(?!\s*+(?:match|stipend|bonus|kicker|allowance|%))"
)
# Currencies by what names them; the first that fits counts, so "$ CAD" is Canadian.
CURRENCIES = {
    "CAD": r"(?i)\bCAD|C\$",
    "AUD": r"(?i)\bAUD|A\$",
    "EUR": r"(?i)\bEUR|€",
    "GBP": r"(?i)\bGBP|£",
    "USD": r"(?i)\bUSD|\$",
}
# How often pay of a named period is paid in a year of full-time work.
PERIODS = {
    2080: r"(?i)\b(hourly|per hour|an hour)\b|/\s*(h|hr|hour)\b",
    260: r"(?i)\b(daily|per day|a day)\b|/\s*day\b",
    52: r"(?i)\b(weekly|per week|a week)\b|/\s*(wk|week)\b",
    12: r"(?i)\b(monthly|per month|a month)\b|/\s*(mo|month)\b",
}
OPEN_ENDED = r"(?i)\bor more\b|[0-9k]\s*\+|\bfrom\b|\bat least\b"
YEARLY_PAY = (10_000, 1_000_000)

# Levels by the words that name them in a title, highest first.
SENIORITY = {
    "head": r"(?iU)\b(head of|director|vp|vice president|chief)\b",
    "principal": r"(?iU)\bprincipal\b",
    "staff": r"(?iU)\bstaff\b",
    "lead": r"(?iU)\blead\b",
    "senior": r"(?iU)\b(senior|sénior|sr)\b",
    "mid": r"(?iU)\b(mid|mid-level|intermediate)\b",
    "junior": r"(?iU)\b(junior|jr|entry[- ]level|graduate)\b",
    "intern": r"(?iU)\b(intern|internship|trainee)\b",
}

ANYWHERE = "anywhere|worldwide|global"
# Regions by what names them in a location restriction, with their time zones in hours from UTC.
REGIONS = {
    "United States": (r"usa|u\.s\.|(?-i:US)|united states|north america|americas", -10, -5),
    "Canada": ("canada|north america|americas", -8, -3),
    "Latin America": ("latin america|latam|south america|americas", -8, -2),
    "United Kingdom": ("uk|united kingdom|europe|emea", 0, 0),
    "Europe": ("europe|eu|emea", 0, 3),
    "Middle East": ("middle east|emea", 2, 4),
    "Africa": ("africa|emea", -1, 4),
    "Asia-Pacific": ("asia|asia-pacific|apac", 5, 13),
}
TIME_ZONES = r"(?i)UTC\s*([+-]?[0-9]+)\s*(?:to|-|–)\s*UTC\s*([+-]?[0-9]+)"


def _first_named(text: Column, names: dict) -> Column:
    """The first name whose pattern is found in a text, else null."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in names.items()])


def _yearly_amounts(pay: Column) -> Column:
    """Amounts of a pay text for a year of work; what can't be yearly pay is left out."""
    texts = F.regexp_extract_all(pay, F.lit(AMOUNT), 1)
    in_thousands = F.exists(texts, lambda t: t.rlike("(?i)k$"))
    per_year = F.coalesce(_first_named(pay, PERIODS), F.lit(1))

    def yearly(text: Column) -> Column:
        value = salary_token_value(text)
        # In "100-120k" both are thousands.
        value = F.when(in_thousands & (value < 1000), value * 1000).otherwise(value)
        return (value * per_year).try_cast("decimal(12,2)")

    return F.filter(F.transform(texts, yearly), lambda v: v.between(*YEARLY_PAY))


def _regions(place: Column) -> Column:
    """Regions from which people may apply: those named, or those that share one of the time zones."""
    low, high = (F.regexp_extract(place, TIME_ZONES, n).try_cast("int") for n in (1, 2))

    def open_to(name: str) -> Column:
        pattern, first, last = REGIONS[name]
        named = place.rlike(rf"(?i)(?<!\w)({pattern}|{ANYWHERE})(?!\w)")
        return F.when(F.coalesce((low <= last) & (high >= first), named), F.lit(name))

    regions = F.array_compact(F.array(*map(open_to, REGIONS)))
    return F.when(F.size(regions) > 0, regions)


def normalize_listings(staged: DataFrame) -> DataFrame:
    """One row per listing with its pay range, currency, seniority and regions.

    ``pay_min`` and ``pay_max`` are yearly; hourly to monthly pay counts as full-time work, and
    perks and phone numbers don't count. ``pay_max`` is null if the range is open ("120k+"). Seniority
    comes from the title. Whatever a text does not tell is null.
    """
    pay = F.col("salary_raw")
    read = staged.withColumn("amounts", _yearly_amounts(pay))
    priced = F.size("amounts") > 0
    one_and_more = (F.size("amounts") == 1) & pay.rlike(OPEN_ENDED)
    return read.select(
        "id",
        F.array_min("amounts").alias("pay_min"),
        F.when(~one_and_more, F.array_max("amounts")).alias("pay_max"),
        F.when(priced, _first_named(pay, CURRENCIES)).alias("pay_currency"),
        _first_named(F.col("title"), SENIORITY).alias("seniority"),
        _regions(F.col("location_restriction")).alias("regions"),
    )
