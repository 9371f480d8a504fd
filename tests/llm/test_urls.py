"""Tests for URL rules and blocklist terms, using synthetic URLs."""

from skyledger.llm.queries import URL_RULES
from skyledger.llm.urls import UrlRule, UrlFilter
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, table


def apply_url_filter(spark, url_filter, urls):
    pages = table(spark, "page_id long, url string", enumerate(urls))
    return url_filter.judge(with_clashing_columns(pages))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/X?q#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/casino": ("example.com", "/EN/casino", "com/", "allow"),
        "http://casino.com?to=/en/": ("casino.com", "", None, "block"),
        "x://net/es/a://b": ("net", "/es/a://b", "net/es/", "block"),
        "http://Ä.net:80/fr/\n1": ("Ä.net:80", "/fr/\n1", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = apply_url_filter(spark, UrlFilter(URL_RULES), cases)
    expected = [(page_id, *outcome) for page_id, outcome in enumerate(cases.values())]
    assert_rows(result.select("page_id", "host", "path", "rule", "verdict"), expected)


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    cases = {
        "http://a.example/CASINO24": ("block", ["casino"]),
        "http://a.example/%63asino": ("block", ["casino"]),
        "http://sussex.example/specialist/alphabets": ("allow", []),
        "http://a.example/adult/adult/adult-education": ("allow", ["adult"]),
        "http://free-bets.example/": ("block", ["bets", "free"]),
        "http://farm.example/buy/cheap": ("allow", ["buy", "cheap", "farm"]),
        "http://a.example/" + "é/" * 500_000 + "xxx": ("block", ["xxx"]),
    }
    result = apply_url_filter(spark, UrlFilter(), [*cases, *cases]).select(
        "verdict", "terms"
    )
    assert_rows(result, [*cases.values()] * 2)


def test_earlier_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "example", "/ab"), UrlRule("allow", "a.example", "/")]
    rules_only_filter = UrlFilter(rules, strict_terms=(), soft_terms={})
    assert_rows(
        apply_url_filter(spark, rules_only_filter, ["http://a.example/ab"]).select(
            "verdict"
        ),
        [("block",)],
    )
