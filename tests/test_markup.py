"""Tests for text and link extraction and charset decoding. All pages are synthetic; most are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterloom.functions import charsets
from rosterloom.functions.charsets import decode_body
from rosterloom.functions.markup import normalize_white_space, read_page
from rosterloom.operators.pages import decode_pages, parse_pages
from rosterloom.queries import crawl
from tests.brute_force import web
from tests.datasets import timestamp_at, write_dataset
from tests.helpers import create_df, collect_rows

HTML_FRAGMENTS = [
    *(
        f"<{slash}{name}>"
        for name in "p DIV nav Footer iframe a b br".split()
        for slash in ("", "/")
    ),
    *(
        "<a href=x>",
        "<A HREF='y&amp;z'>",
        '<a title="a>b" href = "">',
        "<a href>",
        "<a href=/p/>",
    ),
    *(
        '<a href="q"/>',
        "<nav/>",
        "<a data-href=no>",
        "<a href=1 href=2>",
        "<navy>",
        "</p\n>",
    ),
    *(
        "<script>a<b</p></SCRIPT>",
        "<style x>p{}</style >",
        "<!-- <nav> -->",
        "<!DOCTYPE html>",
    ),
    *(
        "Word",
        " ",
        "  ",
        "\t",
        "\r\n",
        "\xa0",
        "&amp;",
        "&eacute; ",
        "&#150;",
        "&nosuch; ",
        "1 < 2",
    ),
]


def extract_text_and_anchors(html):
    text, links, anchor_buffer = read_page(html)
    return text, [
        (
            href,
            (
                anchor_buffer[start : start + size].decode().strip().lower()
                if anchor is None
                else anchor
            ),
        )
        for href, anchor, start, size in links
    ]


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_read_page_matches_reference_parser(html):
    text, links = web.parse_page(html)
    assert extract_text_and_anchors(html) == (text, links)
    assert read_page(html, with_links=False) == (text, [], b"")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<title>T</title><nav><nav>a</nav>b</nav>c", "T c"),
        ("<div><footer>a</div>b", "b"),
        ("a<footer>b", "a"),
        ("a</nav>b<!-- c -->d", "a b d"),
        ("<script>'</p><nav>'</script>a", "a"),
        ("&amp;lt;", "&lt;"),
        pytest.param(
            f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}", id="endless entity"
        ),
        ("", ""),
    ],
)
def test_extracts_visible_text(html, text):
    assert read_page(html)[0] == text


def test_anchor_text_concatenates_only_visible_text_nodes():
    html = '<li><a href=" x">My<b>Lab</b><nav>menu</nav> </li>after'
    assert extract_text_and_anchors(html)[1] == [(" x", "mylab")]


def test_crawl_queries_handle_many_unclosed_links(spark, tmp_path):
    def write_page_dataset(name, num_links):
        page = {
            "fetch_id": 1,
            "url": "http://a/",
            "fetched_at": timestamp_at(),
            "html": "<a href=x>Wörd " * num_links,
        }
        row = {"row_id": 1, "website": "http://a/"}
        return write_dataset(tmp_path / name, page_fetches=[page], roster=[row])

    adversarial_dir = write_page_dataset("hostile", 30_000)
    assert (
        collect_rows(crawl.resolve_links(spark, adversarial_dir), "target")
        == [("http://a/x",)] * 30_000
    )
    assert (
        collect_rows(crawl.link_decisions(spark, adversarial_dir), "decision")
        == [("long_page",)] * 30_000
    )
    assert collect_rows(
        crawl.crawl_sites(spark, adversarial_dir), F.length("content")
    ) == [(15_000,)]
    anchors = collect_rows(
        crawl.page_links(spark, write_page_dataset("nested", 2000)), "link_no", "anchor"
    )
    assert anchors == [(n + 1, " ".join(["wörd"] * (2000 - n))) for n in range(2000)]


def test_link_without_path_preserves_base_url_dot_segments(spark, tmp_path):
    page = {
        "fetch_id": 1,
        "url": "http://a/b/../c",
        "fetched_at": timestamp_at(),
        "html": "<a href=?q></a><a href=d>",
    }
    links_df = crawl.resolve_links(spark, write_dataset(tmp_path, page_fetches=[page]))
    assert collect_rows(links_df, "target") == [("http://a/b/../c?q",), ("http://a/d",)]


def test_normalize_white_space_splits_only_on_line_breaks_and_double_spaces():
    text = " a b  c   d\te\xa0f\r\ng\N{LINE SEPARATOR}h \xa0 i "
    assert normalize_white_space(text) == "a b\nc\nd\te\xa0f\ng\nh \xa0 i"


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a x="',
        "<!--",
        "<script>",
        "<script ",
        "<p>",
        "=",
        "<p></x>",
        "<p><b><i></b>",
    ],
)
def test_repeated_malformed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    read_page(piece * 200_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("text", "charset", "content_type", "evidence"),
    [
        ("ação 研", "utf-8", None, "bytes"),
        ("ação 研", "utf-8", "text/html; charset=koi8-r", "bytes"),
        ("ação 研", "utf-8-sig", "text/html; charset=latin-1", "bom"),
        ("ação 研", "utf-16", "text/html; charset=utf-8", "bom"),
        ("ação 研", "utf-32", None, "bom"),
        *(
            ("<p>ação 研", f"utf-{variant}", None, "bytes")
            for variant in ("16-le", "16-be", "32-le", "32-be")
        ),
        ("<p>plain", "utf-16-le", "text/html; charset=utf-8", "bytes"),
        ("“JOSÉ” e ação", "cp1252", None, "fallback"),
        ("plain", "utf-16-le", "text/html; charset=UTF-16LE", "header"),
        ("“ação”", "cp1252", "text/html; charset=utf-8", "fallback"),
        ("“ação”", "cp1252", "text/html; charset=ISO-8859-1", "fallback"),
        ("“ação”", "cp1252", "text/html; charset=utf-16", "fallback"),
        ("“ação”", "cp1252", "text/html; charset=zlib", "fallback"),
        ("наука", "koi8-r", 'text/html; Charset="KOI8-R"', "header"),
        (
            "<meta charset=shift_jis>研究",
            "shift_jis",
            "text/html; charset=nonsense",
            "meta",
        ),
        ("", "utf-8", None, "bytes"),
    ],
)
def test_decode_body_round_trips_encoded_text(text, charset, content_type, evidence):
    decoded, _, actual_evidence = decode_body(text.encode(charset), content_type)
    assert (decoded, actual_evidence) == (text, evidence)


def test_mixed_charsets_are_decoded_per_segment():
    assert decode_body("ação ".encode() + "ação".encode("cp1252"))[:2] == (
        "ação ação",
        "utf-8+cp1252",
    )
    assert (
        decode_body("ação ".encode("cp1252") * 50 + "研".encode())[0]
        == "ação " * 50 + "研"
    )


@given(
    st.binary(),
    st.sampled_from([None, "charset=utf-7", "charset=utf-16", "charset=gb18030"]),
)
def test_arbitrary_bytes_decode_to_utf8_encodable_text(body, content_type):
    decode_body(body, content_type)[0].encode()


def test_decodes_and_parses_dataframe(spark):
    rows = [(1, "<p>Olá".encode("cp1252"), None), (2, None, "text/html")]
    pages_df = parse_pages(
        decode_pages(create_df(spark, "n int, body binary, content_type string", rows))
    )
    assert collect_rows(pages_df, "n", "charset", "text") == [
        (1, "cp1252", "Olá"),
        (2, None, ""),
    ]


def test_decode_pages_matches_decode_body_and_skips_udf_for_valid_utf8(
    spark, monkeypatch
):
    # All bodies, including the corrupt ones, are synthetic test data.
    utf8_bodies = [
        text.encode()
        for text in ("", "ação 研😀", "\ufeff", "\ufeff\ufeffé\0", "\uffff")
    ]
    udf_bodies = [
        b"\xef\xbb\xbfa\xff",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
        b"a\xc3",
        b"a\0",
    ]
    udf_bodies += [
        "<p>研".encode(charset)
        for charset in ("utf-16", "utf-32", "utf-16-le", "iso2022_jp")
    ]
    header = "text/html; charset=iso-2022-jp"
    bodies = list(enumerate(utf8_bodies + udf_bodies))
    pages_df = create_df(
        spark,
        "n int, body binary, content_type string",
        [(*body, header) for body in bodies],
    )
    assert collect_rows(decode_pages(pages_df)) == [
        (n, *decode_body(body, header)) for n, body in bodies
    ]

    udf_inputs = []
    original_udf = charsets._decoded_in_python
    monkeypatch.setattr(
        charsets,
        "_decoded_in_python",
        lambda *args: udf_inputs.append(args[0]) or original_udf(*args),
    )
    decode_pages(pages_df)
    assert collect_rows(pages_df.filter(udf_inputs[0].isNotNull()), "n") == [
        (n,) for n, _ in bodies[len(utf8_bodies) :]
    ]


def test_parse_pages_replaces_invalid_utf8_bytes(spark):
    pages_df = create_df(spark, "body binary", [(b"<p>a\xffb",)]).selectExpr(
        "CAST(body AS string) AS html"
    )
    assert collect_rows(parse_pages(pages_df), "text") == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]
