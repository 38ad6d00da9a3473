"""URL verdicts against trying every rule on every URL."""

from hirelens.llm.jobs import URL_RULES
from hirelens.llm.url_rules import judge_urls

URLS = [
    "https://shop.example.net/en/1?x=/de/", "http://EXAMPLE.net/en", "https://example.net",
    "https://a.b.example.com/de/", "https://notexample.com/de/", "https://x.org/fr/", "x.org/fr/",
    "ftp://net/", "https://net", "https://example.org/FR/", "https://u@x.net:80/a", "://", "", None,
    "https://a.net/\nb", "https://example.com/de", "see http://one.net/?u=http://two.org/fr/",
]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(rule), rule, verdict))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_match_trying_every_rule(spark):
    rules = [*URL_RULES, ("block", "x.org/"), ("allow", "example.com/de/deep/")]
    rows = [(i, url) for i, url in enumerate(URLS)] + [(None, URLS[0]), (0, URLS[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS verdict")
    found = sorted(map(tuple, judge_urls(pages, rules).collect()), key=repr)
    assert found == sorted(((i, *expected(url, rules)) for i, url in rows), key=repr)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "https://a.net/")], "page_id long, url string")
    assert judge_urls(pages, []).first().verdict == "allow"
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
