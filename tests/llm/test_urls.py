"""Tests for URL rule matching against a brute-force reference. The URLs are synthetic."""

from __future__ import annotations

from itertools import product

import pytest

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns, with_duplicate_and_null_ids
from tests.support import sort_rows, get_physical_plan, read_extract_rows, values
from tillwright.llm import queries
from tillwright.llm.urls import classify_urls, create_rules_df
from tillwright.session import create_literal_df

HOSTS = [
    "",
    ".com",
    "com",
    "xcom",
    "EXAMPLE.com",
    "notexample.com",
    "a.b.www.example.com",
    "example.com:80",
    "É.net",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/en/a/b?c=/es/#d",
    "?x=/en/",
    "#/en/",
    "/es/x://y",
    "/admin.php",
    "/漢/7",
]


def pages(spark, rows):
    df = create_literal_df(spark, rows, "page_id long, url string")
    return with_conflicting_columns(df).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS verdict", "4 AS prefix"
    )


def test_classifies_sample_urls_using_only_builtin_functions(spark, sample_dir):
    page_rows = read_extract_rows(sample_dir, "pages")
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    expected = [
        (row["page_id"], *brute_force.url_verdict(row["url"], queries.URL_RULES))
        for row in page_rows
    ]
    assert values(verdicts_df) == expected
    plan = get_physical_plan(verdicts_df)
    assert (
        "struct<page_id:bigint,url:string>" in plan
        and "Python" not in plan
        and "NestedLoop" not in plan
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_handles_edge_case_urls_rule_ties_and_prefix_collisions(
    spark, no_broadcast, prefix_bytes
):
    rules = [
        *queries.URL_RULES * 2,
        ("block", "com", "/adm"),
        ("block", "xcom", ""),
        ("block", "net", "/漢/"),
    ]
    rules += [
        ("allow", "net", "/es/"),
        ("allow", "b.www.example.com", "/"),
        ("allow", "www.example.com", "/EN"),
    ]
    rules += [("block", f"site{i}.org", "/") for i in range(600)]
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        f"http://{'a.' * 5000}example.com/en/{'b/' * 5000}",
        "x://site7.org/",
    ]
    rows = with_duplicate_and_null_ids(dict(enumerate(urls)))
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", "/"),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    verdicts_df = classify_urls(
        pages(spark, rows),
        create_rules_df(spark, rules + invalid_rules),
        prefix_bytes=prefix_bytes,
    )
    assert values(verdicts_df) == sort_rows(
        (page_id, *brute_force.url_verdict(url, rules)) for page_id, url in rows
    )


def test_handles_empty_tables_and_null_rule_path(spark):
    page_df = pages(spark, [(1, "http://a.com")])
    assert values(
        classify_urls(page_df, create_rules_df(spark, []), default="block")
    ) == [(1, "a.com", "", None, "block")]
    assert values(
        classify_urls(page_df, create_rules_df(spark, [("block", "COM", None)]))
    ) == [(1, "a.com", "", "com", "block")]
    assert (
        values(
            classify_urls(pages(spark, []), create_rules_df(spark, queries.URL_RULES))
        )
        == []
    )
