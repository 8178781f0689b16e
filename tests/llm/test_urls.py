"""Tests for URL classification. All hosts are made up for the tests."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from starmart.llm import jobs
from starmart.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    TokenRule,
    classify_urls,
    mine_rules,
)
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import make_arrow_table, assert_same_rows, make_dataframe

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"

CASES = [
    (
        "http://WWW.Example.NET/en/a?b=/c#d",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://example.net", "example.net", "", None, ALLOW),
    ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://planet/", "planet", "/", None, ALLOW),
    (
        "a://b.example.com/de/x://y\nz",
        "b.example.com",
        "/de/x://y\nz",
        "example.com/de/",
        BLOCK,
    ),
    ("://É.org/fr/" + "x" * 50_000, "É.org", "/fr/" + "x" * 50_000, "org/fr/", ALLOW),
    ("example.net/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_site_rule_takes_precedence(spark):
    ids = [*range(len(CASES)), 0, None]
    cases = [*CASES, CASES[0], CASES[1]]
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [(page_id, case[0]) for page_id, case in zip(ids, cases)]
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), jobs.SITE_RULES, []
    )
    assert_same_rows(
        classified_df,
        [(page_id, *case[1:], None, None) for page_id, case in zip(ids, cases)],
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_token_rules_require_all_tokens_and_site_rules_take_precedence(spark):
    urls = [
        "x://win.test/Prize-2",
        "x://win.test/news",
        "x://prize.test/win",
        "x://win.ok/prize",
    ]
    pages_df = make_dataframe(spark, PAGES_SCHEMA, list(enumerate([*urls, "x://tie/"])))
    site_rules = [SiteRule(ALLOW, "ok"), SiteRule(BLOCK, "tie"), SiteRule(ALLOW, "tie")]
    classified_df = classify_urls(
        pages_df, site_rules, [TokenRule(("host:win", "path:prize"), 0.95, 20)]
    )
    verdicts = [row.verdict for row in classified_df.orderBy("page_id").collect()]
    assert verdicts == [BLOCK, ALLOW, ALLOW, ALLOW, BLOCK]


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    rng, examples = random.Random(0), []
    for _ in range(400):
        tokens = set(rng.sample("abcdefgh", 3))
        examples.append(
            (tokens, "a" in tokens or {"b", "c"} <= tokens or rng.random() < 0.1)
        )
    rows = [(f"x://{'.'.join(tokens)}/", blocked) for tokens, blocked in examples]
    labelled_df = make_dataframe(
        spark, LABELLED_URLS_SCHEMA, [*rows, (None, True), ("x://d/", None)]
    )

    expected = {}
    for itemset in (
        itemset for size in (1, 2, 3) for itemset in combinations("abcdefgh", size)
    ):
        labels = [blocked for tokens, blocked in examples if tokens >= set(itemset)]
        meets_thresholds = sum(labels) >= 5 and sum(labels) >= 0.9 * len(labels)
        if meets_thresholds and not any(
            set(antecedent) < set(itemset) for antecedent in expected
        ):
            expected[itemset] = (sum(labels) / len(labels), len(labels))
    rules = mine_rules(with_conflicting_columns(labelled_df), min_count=5)
    assert {("a",), ("b", "c")} <= expected.keys()
    assert {
        tuple(t.removeprefix("host:") for t in r.tokens): r[1:] for r in rules
    } == expected
    with pytest.raises(ValueError, match="min_support"):
        mine_rules(labelled_df, max_rules=3)


def test_job_blocks_sites_sharing_tokens_with_seed_hosts(spark, tmp_path):
    urls = ["x://lucky-casino.test/a"] * 30 + [
        f"x://blog.test/a/{n}" for n in range(30)
    ]
    pages = list(enumerate(["x://lucky-spins.test/b", *urls]))
    pq.write_table(make_arrow_table(PAGES_SCHEMA, pages), tmp_path / "pages.parquet")
    blocked_df = jobs.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert sorted(row.page_id for row in blocked_df.collect()) == list(range(31))


def test_empty_input_produces_no_verdicts(spark, tmp_path):
    pq.write_table(make_arrow_table(PAGES_SCHEMA, []), tmp_path / "pages.parquet")
    assert jobs.url_verdicts(spark, str(tmp_path)).collect() == []
