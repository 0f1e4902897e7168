"""Tests for column expressions, using synthetic boundary values."""

import ipaddress
import itertools
import random
import sys

from pyspark.sql import functions as F

from rosterloom.functions import labels, reports, text, urls
from rosterloom.operators.pages import resolve_links
from tests.brute_force import scoring, web
from tests.helpers import evaluate, create_df, collect_rows

VALUE = "value"


def assert_expression_results(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_whitespace_set_matches_python_isspace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_pending_labels(spark):
    pending_cases = dict.fromkeys(
        [None, "N/A", "", "\xa0", " ERRO\n", "None", "NaN"], True
    )
    completed_cases = dict.fromkeys(["n/a", " N/A", "High", "Fit Alto", "erro!"], False)
    assert_expression_results(
        spark, labels.is_pending(VALUE), pending_cases | completed_cases
    )


def test_resolve_grade_uses_priority_and_ignores_position_and_negation(spark):
    expected = {
        "not fit alto; final: Fit Baixo": "Fit Alto",
        "fit baixo or FIT MUITO ALTO": "Fit Muito Alto",
        "outfit muito baixo": "Fit Muito Baixo",
        "fit  alto": "Fit Baixo",
        "": "Fit Baixo",
    }
    assert_expression_results(spark, labels.resolve_grade(VALUE), expected)


def test_site_key_strips_whitespace_then_trailing_slashes(spark):
    expected = {
        "\thttp://A/x//\xa0": "http://A/x",
        "a /": "a ",
        "a/#b": "a/#b",
        "/": "",
        None: None,
    }
    assert_expression_results(spark, urls.site_key(VALUE), expected)


def test_is_crawlable_requires_lowercase_http_substring(spark):
    expected = {
        "see http": True,
        "HTTP://A.EXAMPLE": False,
        "www.a.example": False,
        None: False,
    }
    assert_expression_results(spark, urls.is_crawlable(VALUE), expected)


def test_search_terms_are_matched_literally(spark):
    value_col = F.col(VALUE)
    assert_expression_results(
        spark,
        text.contains_any(value_col, [".*", r"\E("]),
        {"a": False, "a.*": True, r"\E(": True},
    )
    assert_expression_results(
        spark, text.contains_any(value_col, []), {"": False, "a": False}
    )
    suffix_cases = {"box.com": True, "x.com\n": False, "xxcom": False, "a🔬": True}
    assert_expression_results(
        spark, text.ends_with_any(value_col, ["x.com", "🔬"]), suffix_cases
    )


def test_report_parsing_matches_line_by_line_reference_parser(spark):
    fragments = [
        *"\n\n\n\r :*#x\xa0",
        "1.",
        "2.",
        "3.",
        "5.",
        "6.",
        "\n1. S:",
        "\n**4. V:** ",
        "7",
        "0",
        "100",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts.append("2. Long:" + "\nline" * 100_000)
    sections = reports.split_report(VALUE)
    part_cols = (
        reports.extract_part_text(sections, part)
        for part in list(reports.PART_NUMBERS)[1:]
    )
    actual = evaluate(
        spark, F.struct(reports.extract_section_score(sections), *part_cols), texts
    )
    assert [tuple(row.values()) for row in actual] == [
        scoring.parse_report(t) for t in texts
    ]


def test_bracketed_host_must_be_valid_ipv6_address(spark):
    def is_ipv6(address):
        try:
            return bool(ipaddress.IPv6Address(address))
        except ValueError:
            return False

    rng = random.Random(0)
    groups = ["1", "aB0", "ffff"] * 3 + ["", "", "12345", "1.2.3.4", "1.2.3.256"]
    addresses = [
        ":".join(rng.choices(groups, k=rng.randint(1, 10))) for _ in range(8000)
    ]
    expected = {f"//[{address}]:80": is_ipv6(address) for address in addresses}
    expected |= {"": True, "//u@a.example:1": True, "//[::1": False, "//a]": False}
    assert_expression_results(spark, urls.is_valid_authority(F.col(VALUE)), expected)


def test_resolve_links_matches_standard_library(spark):
    base_urls = [
        "http://a/b/c/d;p?q",
        "https://A:80",
        "http://a/b/#f",
        "http://a/?x=/y/z",
    ]
    segments = (
        itertools.product(["g", ".", "..", "..g", "h;x"], repeat=n) for n in (1, 2, 3)
    )
    paths = ["/".join(path) for path in itertools.chain(*segments)]
    hrefs = [
        prefix + path + suffix
        for path in paths
        for prefix in ("", "/")
        for suffix in ("", "/", "?y/../z#s")
    ]
    hrefs += [
        "",
        "?y",
        "#s",
        "//g",
        "//g/x;p?q",
        "g:h",
        "mailto:a@b;c",
        "https://x/a b%20",
        "1a:b",
    ]
    hrefs += [
        " \x01g\th\r\n ",
        "http://[bad/",
        "http://[::1]/x",
        "é/\N{LINE SEPARATOR}#\x85",
    ]
    schema = "url string, links array<struct<href: string, anchor: string, at: int, size: int>>"
    pages_df = create_df(
        spark,
        schema,
        [(base_url, [{"href": href} for href in hrefs]) for base_url in base_urls],
    )
    pages_df = pages_df.selectExpr("*", "binary('') AS shared_text")
    resolved_links = collect_rows(
        resolve_links(pages_df), "url", "href", "target", "netloc", "path"
    )
    assert len(resolved_links) == len(base_urls) * len(hrefs)
    for base_url, href, *url_parts in resolved_links:
        assert tuple(url_parts) == (web.resolve_href(base_url, href) or (None,) * 3), (
            base_url,
            href,
        )
