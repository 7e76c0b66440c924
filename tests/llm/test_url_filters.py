"""Tests for URL filter rules on synthetic URLs."""

import random
import re

from bincard.llm import reports, url_filters
from bincard.llm.url_filters import ALLOW, BLOCK, Rule, classify_urls, rule_table
from tests.support import create_dataframe, collect_sorted_rows, sort_rows


def pages(spark, urls: list):
    return create_dataframe(spark, "page_id long, url string", list(enumerate(urls)))


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    cases = {
        "HTTP://Www.EXAMPLE.org/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "https://example.org?/es/": ("example.org", "", None, ALLOW),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "https://a.net/b.com/de/?to=http://c.com/de/": (
            "a.net",
            "/b.com/de/",
            None,
            ALLOW,
        ),
        "://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "x://É\n.com/de/\n": ("É\n.com", "/de/\n", "com/de/", BLOCK),
        "https://casino.example.net/": ("casino.example.net", "/", None, BLOCK),
        "https://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://"
        + "a." * 50_000
        + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", BLOCK),
    }
    pages(spark, list(cases)).selectExpr("*", "1 AS host", "2 AS token").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = collect_sorted_rows(reports.url_verdicts(spark, str(tmp_path)))
    assert [row[1:5] for row in actual] == list(cases.values())


def test_indexed_lookup_matches_brute_force_search(spark):
    def matches(pattern: str, url: str) -> bool:
        wildcard_regexes = {"*": ".*", "^": r"([^\w.%-]|$)"}
        body = "".join(
            wildcard_regexes.get(char, re.escape(char)) for char in pattern.strip("|")
        )
        start_anchor = (
            r"^([^/?]*\.)?"
            if pattern.startswith("||")
            else "^" * pattern.startswith("|")
        )
        return bool(re.search(start_anchor + body + "$" * pattern.endswith("|"), url))

    rng = random.Random(1)
    fragments = ["ad", "s", "x1", ".", ".", "/", "/", "-", "?", "="]
    urls = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(500)]
    patterns = {
        rng.choice(["", "|", "||"])
        + "".join(rng.choices([*fragments, "*", "^"], k=4))
        + rng.choice(["", "", "|"])
        for _ in range(150)
    }
    rules = create_dataframe(
        spark,
        "name string, pattern string",
        [(pattern, pattern) for pattern in patterns],
    )
    rules = rules.selectExpr("*", f"'{BLOCK}' AS action", "0 AS priority")
    actual = collect_sorted_rows(
        classify_urls(pages(spark, [f"http://{url}" for url in urls]), rules),
        "page_id",
        "rule",
    )
    expected = [
        max(
            ((len(pattern), pattern) for pattern in patterns if matches(pattern, url)),
            default=(0, None),
        )[1]
        for url in urls
    ]
    assert [rule for _, rule in actual] == expected and len(set(expected)) > 25


def test_indexes_rule_by_rarest_complete_token(spark):
    patterns = ["||rare.example.com/en/", "||example.com/unfinished", "*loose*"]
    rules = url_filters._compile_rules(
        rule_table(spark, [Rule(pattern, pattern, BLOCK) for pattern in patterns])
    )
    tokens_df = create_dataframe(
        spark,
        "token string",
        [(token,) for token in "rare example example com com com en en".split()],
    )
    token_by_rule = dict(
        collect_sorted_rows(
            url_filters._index_by_rarest_token(rules, tokens_df), "name", "token"
        )
    )
    assert token_by_rule == dict(zip(patterns, ["rare", "example", ""]))


def test_handles_ties_nulls_and_duplicates(spark):
    rules = [
        Rule("yes", "/a/", ALLOW),
        Rule("no", "/b/", BLOCK),
        Rule("no", "/b/", BLOCK),
    ]
    rules += [
        Rule("weak", "/a/b/c", ALLOW, None),
        Rule("none", None, BLOCK),
        Rule("idle", "/a/b/", None),
    ]
    rows = [
        (1, "http://h/a/b/c"),
        (1, "http://h/a/b/c"),
        (1, "http://h/"),
        (None, "http://h/a/"),
        (None, None),
    ]
    result_df = classify_urls(
        create_dataframe(spark, "page_id long, url string", rows),
        rule_table(spark, rules),
        default=BLOCK,
    )
    assert collect_sorted_rows(result_df, "page_id", "rule", "verdict") == sort_rows(
        [
            (1, "no", BLOCK),
            (1, "no", BLOCK),
            (1, None, BLOCK),
            (None, "yes", ALLOW),
            (None, None, BLOCK),
        ]
    )


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            classify_urls(pages(spark, []), rule_table(spark, reports.SITE_RULES))
        )
        == []
    )
    assert collect_sorted_rows(
        classify_urls(pages(spark, ["a://b/c"]), rule_table(spark, []))
    ) == [(0, "b", "/c", None, ALLOW)]
