"""Tests for URL rules and path templates, using synthetic sites."""

import pytest
from pyspark.sql.functions import col

from payledger.llm.queries import URL_RULES
from payledger.llm.tables import visible_text
from payledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, with_clashing_columns


def run_url_filter(spark, pages, rules=()) -> list:
    df = spark.createDataFrame(pages, "url string, bad boolean")
    df = with_clashing_columns(df, "host", "verdict", "segments")
    result = classify_urls(df, col("bad"), rules).collect()
    assert len(result) == len(pages)
    return result


def slug(number: int) -> str:
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en" + "/deep" * 20_000
    cases = [
        (
            "X://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        ("x://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", BLOCK),
        ("x://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", BLOCK),
        (
            f"x://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        ("x://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://example.com?/en/", "example.com", "", None, ALLOW),
        ("x://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
        ("://net/fr/\nx://y", "net", "/fr/\nx://y", "net/fr/", BLOCK),
        ("x://tie.org/", "tie.org", "/", "tie.org/", BLOCK),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rules = [*URL_RULES, UrlRule(BLOCK, "tie.org", "/"), UrlRule(ALLOW, "tie.org", "/")]
    rows = run_url_filter(spark, [(case[0], None) for case in cases], rules)
    assert_extra_columns_preserved(rows)
    assert_same_rows([(r.url, r.host, r.path, r.rule, r.verdict) for r in rows], cases)


def test_templates_generalise_merge_and_block_bad_paths(spark, wide_cluster):
    pages = []
    for n in range(40):
        pages += [
            (f"x://site.org/{part}/{slug(n)}", n > 1) for part in ("tag", "search")
        ]
        pages += [(f"x://site.org/{part}/{n}.html", n < 2) for part in ("news", "blog")]
        pages += [(f"x://other.org/tag/{slug(n)}", False)]
        pages += [
            (f"x://users.org/{slug(n)}/{leaf}", leaf == "ads")
            for leaf in ("ads", "posts")
        ]
    expected = {
        "x://site.org/tag/unseen": ("site.org/{search,...}/*", BLOCK),
        "x://site.org/search/allowed": ("site.org/{search,...}/*", ALLOW),
        "x://site.org/news/999.html": ("site.org/{blog,...}/{n}.html", ALLOW),
        "x://other.org/tag/unseen": ("other.org/tag/*", ALLOW),
        "x://users.org/newcomer/ads": ("users.org/*/ads", BLOCK),
        "x://users.org/newcomer/posts/": ("users.org/*/posts", ALLOW),
        "x://unlabelled.org/tag/g": ("unlabelled.org/*/*", ALLOW),
    }
    pages += [(url, None) for url in expected]
    rows = run_url_filter(spark, pages, [UrlRule(ALLOW, "site.org", "/search/allowed")])
    assert {
        r.url: (r.template, r.verdict) for r in rows if r.url in expected
    } == expected


def test_smoothing_is_applied_once_regardless_of_path_depth(spark):
    pages = [("x://small.org/a/b/c", True)] + [("x://large.org/", False)] * 9
    (row,) = (row for row in run_url_filter(spark, pages) if row.bad)
    assert (row.purity, row.verdict) == (pytest.approx((1 + 5 * 0.1) / 6), ALLOW)


def test_visible_text_strips_markup_and_scripts(spark):
    html = '<head><title>T</title></head><script>a="</p>"</script><!-- c --><p>One <b>two</b><br>3'
    pages = spark.createDataFrame(
        [(html,), ("<style>unclosed",), (None,)], "html string"
    )
    assert [row[0] for row in pages.select(visible_text()).collect()] == [
        "\nOne two\n3",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []
