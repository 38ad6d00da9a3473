"""Allow and block rules for URLs, looked up by the rarest literal token of each rule.

A rule such as ``example.net/en/`` covers a host, all its subdomains and every path that
starts with the rule's. Its host labels and whole path segments must all occur in a URL it
fits, so it is indexed under the one of them that the fewest URLs hold. A URL's own tokens
then fetch the few rules worth trying, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICT_SCHEMA = "page_id long, host string, path string, rule string, verdict string"

HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: str | None) -> tuple[str, str]:
    """Host (lower-cased) and path of a URL; both empty without a ``://``."""
    found = HOST_AND_PATH.search(url or "")
    return (found[1].translate(LOWER_CASE), found[2]) if found else ("", "")


def rule_tokens(rule: str) -> set[str]:
    """Host labels and closed path segments: each is a whole token of every URL that fits."""
    host, slash, path = rule.partition("/")
    return {label for label in host.split(".") if label} | {
        f"/{segment}" for segment in (slash + path).split("/")[1:-1] if segment
    }


def rule_pattern(rule: str) -> re.Pattern:
    """Matches the host and path, written together, of the URLs that a rule fits."""
    host, slash, path = rule.partition("/")
    return re.compile(r"(?:[^/]*\.)?" + re.escape(host) + (re.escape(slash + path) or r"(?:/|\Z)"))


class RuleIndex:
    """Rules by their rarest token, given how many URLs hold each token."""

    def __init__(self, rules: list[tuple[str, str]], counts: dict[str, int]):
        self.by_token = defaultdict(list)
        # Longest first, so a token's first fit is its best; of equal rules blocking wins.
        for verdict, rule in sorted(set(rules), key=lambda r: (-len(r[1]), r[1], r[0] != "block")):
            tokens = sorted(rule_tokens(rule), key=lambda t: (counts.get(t, 0), t))
            entry = (-len(rule), rule, verdict, rule_pattern(rule))
            self.by_token[tokens[0] if tokens else ""].append(entry)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The longest rule that fits and its verdict; without one, no rule and ``allow``."""
        best = None
        tokens = {"", *host.split("."), *(f"/{segment}" for segment in path.split("/")[1:-1])}
        for token in tokens:
            for length, rule, verdict, pattern in self.by_token.get(token, ()):
                if best and best[:2] <= (length, rule):
                    break  # the rest of this token's rules are no longer than the best so far
                if pattern.match(host + path):
                    best = (length, rule, verdict)
                    break
        return best[1:] if best else (None, "allow")


def token_counts(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of the given tokens; one small row per token comes back."""
    after_scheme = F.regexp_extract("url", r"(?s)://([^?#]*)", 1)
    host = F.lower(F.split_part(after_scheme, F.lit("/"), F.lit(1)))
    segments = F.slice(F.split(after_scheme, "/"), 2, F.size(F.split(after_scheme, "/")))
    held = F.array_union(F.split(host, r"\."), F.transform(segments, lambda s: F.concat(F.lit("/"), s)))
    wanted = F.array(*map(F.lit, sorted(tokens)))
    found = pages.select(F.explode(F.array_intersect(held, wanted)).alias("token"))
    return {row.token: row["count"] for row in found.groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One verdict per row of ``pages``: page_id, host, path, rule and verdict.

    ``rules`` are ``(verdict, rule)`` pairs, ``allow`` or ``block`` with ``host/path``; the
    longest rule that fits wins, and a URL without one is allowed. A null URL or one without
    ``://`` has an empty host and path. Null and repeated ids pass through; other columns
    are not read.
    """
    every_token = set().union(*(rule_tokens(rule) for _, rule in rules))
    index = RuleIndex(rules, token_counts(pages, every_token) if every_token else {})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [url_parts(url) for url in batch.column("url").to_pylist()]
            verdicts = [index.judge(*part) for part in parts]
            columns = [*zip(*parts), *zip(*verdicts)] if parts else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return pages.selectExpr("cast(page_id as long) page_id", "url").mapInArrow(judge, VERDICT_SCHEMA)
