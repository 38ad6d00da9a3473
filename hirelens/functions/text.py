"""Column expressions for text rules: word matching, pay text, dates and keys.

Everything here returns a ``pyspark.sql.Column`` so that it runs inside the
JVM under whole-stage codegen. Regex patterns are Java regex literals, built
on the driver so that Spark compiles each one once per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: a Unicode letter, a decimal digit or the underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"

# The characters Python's str.isspace() accepts, as a Java character class.
# Used wherever text is "stripped" the way Python strips it.
SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Line breaks as Python's str.splitlines() knows them, \r\n first.
LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]"

# Substrings that mark a bot-challenge interstitial instead of content,
# compared against the lower-cased page.
BLOCKED_MARKERS = (
    "just a moment",
    "security verification",
    "checking your browser",
    "enable javascript",
    "cf-browser-verification",
    "challenge-platform",
    "ray id",
)

# A pay line names pay (case-insensitive, unanchored, so "remote" holds "ote")...
PAY_KEYWORD_PATTERN = (
    r"(?iU)(salary|compensation|pay\s*range|base\s*pay|base\s*salary|ote|on[-\s]*target)"
)
# ...and has money: "$" or "USD" plus optional white space right before a digit or comma.
MONEY_PATTERN = r"(?iU)(\$|USD\s*)[\d,]"

# One number in pay text: a digit, digits or commas, optional decimals, optional
# white space and an optional thousands suffix.
SALARY_TOKEN_PATTERN = r"([0-9][0-9,]*(?:\.[0-9]+)?\s*[kK]?)"

# A posting date as a loader accepts it: ISO day, optionally followed by "T" and anything.
ISO_DAY_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$"


def pattern_around_term(term: Column, boundary: str = "word") -> Column:
    """Java regex, per row, that finds ``term`` case-insensitively as a whole word.

    ``boundary="word"``: the occurrence must start and end with a word
    character and have no word character just before or after it, so a term
    that begins or ends with a symbol (``C#``, ``.NET``) never matches.
    ``boundary="symbol"``: only the neighbours are checked, so ``C#`` matches
    ``C# only`` but not ``C#9``.
    """
    inside = {"word": (f"(?={WORD_CHAR})", f"(?<={WORD_CHAR})"), "symbol": ("", "")}
    if boundary not in inside:
        raise ValueError(f"unknown boundary rule: {boundary!r}")
    before, after = inside[boundary]
    return F.concat(
        F.lit(f"(?iu)(?<!{WORD_CHAR}){before}\\Q"),
        F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
        F.lit(f"\\E{after}(?!{WORD_CHAR})"),
    )


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def week_start(date_col: Column) -> Column:
    """The Monday on or before a date; null stays null."""
    return F.trunc(date_col, "week")


def is_blocked_page(html: Column) -> Column:
    """True when the lower-cased page holds any bot-challenge marker."""
    lowered = F.lower(html)
    flag = F.lit(False)
    for marker in BLOCKED_MARKERS:
        flag = flag | lowered.contains(marker)
    return flag


def listing_key(href: Column) -> Column:
    """Listing id from a link: trailing '/' removed, then the last path segment."""
    return F.substring_index(F.regexp_replace(href, "/+$", ""), "/", -1)


def salary_line(description: Column) -> Column:
    """First stripped, non-empty line that names pay and holds a money amount."""
    lines = F.transform(F.split(description, LINE_BREAK), py_strip)
    hits = F.filter(
        lines,
        lambda line: (F.length(line) > 0)
        & line.rlike(PAY_KEYWORD_PATTERN)
        & line.rlike(MONEY_PATTERN),
    )
    return F.get(hits, 0)


def salary_token_texts(salary_raw: Column) -> Column:
    """Every number token of pay text, left to right (null text has none)."""
    return F.regexp_extract_all(F.coalesce(salary_raw, F.lit("")), F.lit(SALARY_TOKEN_PATTERN), 1)


def salary_token_value(token: Column) -> Column:
    """Pay value of one token as decimal(20,4): its digits and '.', times 1000 after k/K."""
    digits = F.regexp_replace(token, "[^0-9.]", "")
    thousands = token.rlike("[kK]$")
    plain = digits.try_cast("decimal(20,4)")
    scaled = (digits.try_cast("decimal(30,8)") * F.lit(1000)).try_cast("decimal(20,4)")
    return F.when(thousands, scaled).otherwise(plain)


def parse_update_date(text: Column) -> Column:
    """Date of a loader's date text: trimmed ISO day (optionally 'T...'), else null."""
    trimmed = py_strip(text)
    return F.when(
        trimmed.rlike(ISO_DAY_PATTERN), F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd")
    )


def age_days(label: Column) -> Column:
    """Days since posting from a relative age label ('3d', '5h', 'today'); else null."""
    value = F.lower(py_strip(label))
    return (
        F.when(value.rlike("^[0-9]+d$"), F.regexp_extract(value, "^([0-9]+)d$", 1).try_cast("int"))
        .when(value.rlike("^[0-9]+h$") | value.isin("today", "just now"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )
