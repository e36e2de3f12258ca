"""Tests for URL filtering, validated against brute-force rule matching."""

import random

import duckdb
import pytest

from phraselight.llm import plans, plans_sql
from phraselight.llm.digest_index import IndexLayout
from phraselight.llm.url_filter import build_url_filter
from tests.comparing import assert_same_rows
from tests.llm.helpers import table, add_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"
HASH_COLLISION_LAYOUT = IndexLayout(shard_bytes=3000, digest_bits=3)


@pytest.mark.parametrize("layout", [IndexLayout(), HASH_COLLISION_LAYOUT])
def test_longest_matching_rule_takes_precedence(spark, layout):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "ü"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/😀"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [random_host_and_path() for _ in range(600)]

    def evaluate_rules(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    pages = table(
        spark,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
        PAGES_SCHEMA,
    )
    verdicts_df = build_url_filter(
        table(spark, rules, RULES_SCHEMA), "block", layout
    ).judge(pages)
    assert_same_rows(
        verdicts_df,
        [(i, *parts, *evaluate_rules(*parts)) for i, parts in enumerate(url_parts)],
    )


def test_handles_edge_case_urls_and_invalid_rules(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "x", "block"),
        ("org", "/", None),
    ]
    rules = [
        *plans.URL_RULES,
        *plans.URL_RULES,
        *invalid_rules,
        ("SPAM.org", None, "block"),
    ]
    long_host = "a." * 100_000 + "net"
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "HTTP://Ä.Example.NET/en/A?q=/de/": (
            "Ä.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/\n#x": ("notexample.net", "/en/\n", "net/", "block"),
        "http://a.net?u=http://b.net/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://spam.org#": ("spam.org", "", "spam.org", "block"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
    }
    pages = table(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA)
    pages = add_conflicting_columns(pages, "host rule verdict judgement")
    url_filter = build_url_filter(
        add_conflicting_columns(table(spark, rules, RULES_SCHEMA), "key digest")
    )
    assert_same_rows(
        url_filter.judge(pages), [(None, *row) for row in expected.values()] * 2
    )
    allowed = [row for row in pages.collect() if expected[row.url][3] == "allow"]
    assert_same_rows(url_filter.keep_allowed(pages), allowed)
    assert url_filter.judge(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_empty_rules_allow_by_default_and_oversized_index_raises(spark):
    verdicts_df = build_url_filter(table(spark, [], RULES_SCHEMA)).judge(
        table(spark, [(1, "a://b/")], PAGES_SCHEMA)
    )
    assert_same_rows(verdicts_df, [(1, "b", "/", None, "allow")])
    with pytest.raises(ValueError, match="max_bytes"):
        build_url_filter(
            table(spark, plans.URL_RULES, RULES_SCHEMA),
            layout=IndexLayout(max_bytes=100),
        )


def test_page_verdicts_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/pages.parquet").create_view(
            "pages"
        )
        expected = connection.sql(plans_sql.PAGE_VERDICTS).fetchall()
    assert_same_rows(plans.page_verdicts(spark, f"{data_root}/sf0.01"), expected)
