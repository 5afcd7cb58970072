import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.made_up import get_executed_plan, table, with_conflicting_columns
from waypost.llm.queries import URL_RULES
from waypost.llm.url_rules import index_rules, judge_urls, create_rule_table
from waypost.operators import joins

PAGE_SCHEMA = "page_id long, url string"
# Synthetic URLs: the Cartesian product of hosts and paths.
HOSTS = "example.net A.Example.NET net xnet example.net:80 u@example.net example.com badexample.com É.org ads1.cdn.io x."
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/de/1?x=/en/",
    "/fr/#/",
    "?/en/",
    "/a+b(c)/x",
    "/x/ads/\ny",
    "/english/",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS.split(), PATHS)]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "a?b://net/x://org/fr/",
    "x://example.net/en/" + "long/" * 50_000,
]
PATTERNS = dict.fromkeys(
    ["*/*/ads/", "ads*.cdn.io", "Example.COM/a+b(c)", "*/E*"], "block"
) | {"net/eng": "allow"}


def reference_rule_match(url: str | None, rules: dict[str, str]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    suffixes = [
        host,
        *(host[index + 1 :] for index, char in enumerate(host) if char == "."),
    ]

    def matches_wildcard(pattern: str, text: str) -> bool:
        return bool(
            re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text, re.DOTALL)
        )

    def matches_rule(rule: str) -> bool:
        rule_host, slash, rule_path = rule.partition("/")
        return any(
            matches_wildcard(rule_host.lower(), suffix) for suffix in suffixes
        ) and matches_wildcard(f"{slash}{rule_path}*", path)

    rule = min(
        filter(matches_rule, rules),
        key=lambda rule: (-len(rule), rules[rule] != "block", rule),
        default=None,
    )
    return host, path, rule, rules.get(rule, "allow")


@pytest.mark.parametrize(
    ("rules", "broadcast_limit"),
    [(URL_RULES, "1000000"), (URL_RULES | PATTERNS, "0"), ({}, "0")],
)
def test_verdicts_match_brute_force(
    spark, configure, monkeypatch, rules, broadcast_limit
):
    monkeypatch.setattr(joins, "LANE_ROWS", 20)
    configure(joins.BROADCAST_LIMIT_SETTING, broadcast_limit)
    rows = [
        *enumerate(URLS + EDGE_CASE_URLS),
        (3, URLS[3]),
        (None, URLS[3]),
        (3, URLS[1]),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host path rule verdict token"
    )
    verdicts_df = judge_urls(pages_df, create_rule_table(spark, rules))
    assert Counter(map(tuple, verdicts_df.collect())) == Counter(
        (page_id, *reference_rule_match(url, rules)) for page_id, url in rows
    )
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_longest_rule_takes_precedence_and_ties_prefer_block(spark):
    rules = [
        ("b.org/", "allow"),
        ("org/xy", "block"),
        ("org/xy", "block"),
        ("org/xyz", "allow"),
    ]
    rules += [(None, "block"), ("", "block"), ("b.org/xyz", None)]
    pages_df = table(
        spark, enumerate(["x://b.org/xy", "x://b.org/xyz", "x://c.com/"]), PAGE_SCHEMA
    )
    verdicts_df = judge_urls(
        pages_df, table(spark, rules, "rule string, verdict string"), default="block"
    )
    expected = [("org/xy", "block"), ("org/xyz", "allow"), (None, "block")]
    assert [row[3:] for row in sorted(verdicts_df.collect())] == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    token_counts_df = table(
        spark,
        [("com", 5), ("shop", 3), ("/en", 4), ("/cart", 1)],
        "token string, count long",
    )
    patterns = ["shop.com/en/", "shop.com/cart/", "shop.com/cart", "sh*.com", "*/a*"]
    rules_df = create_rule_table(spark, dict.fromkeys(patterns, "block"))
    assert dict(
        index_rules(rules_df, token_counts_df).select("rule", "token").collect()
    ) == {
        "shop.com/en/": "shop",
        "shop.com/cart/": "/cart",
        "shop.com/cart": "shop",
        "sh*.com": "com",
        "*/a*": "",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        judge_urls(
            table(spark, [], PAGE_SCHEMA), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
