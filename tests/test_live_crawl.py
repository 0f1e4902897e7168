"""Tests for live crawling against synthetic pages. No test accesses the network."""

import io
import urllib.request
import urllib.response
from email import message_from_string
from urllib.error import URLError

import pandas as pd
import pytest

from rosterloom.plans.crawling import LiveCrawl
from rosterloom.sources import web as web_source
from rosterloom.sources.append_log import AppendLog
from rosterloom.sources.dataset import Dataset
from rosterloom.sources.web import Fetcher, HttpTransport, RecordedFetcher, Response
from tests.datasets import timestamp_at, write_dataset
from tests.fakes import FakeWeb
from tests.helpers import create_df, collect_rows, written_tables


def links(*hrefs):
    return "".join(f'<a href="{href}">Lab</a>' for href in hrefs)


def test_crawl_requests_each_required_page_once_and_logs_failures(spark, tmp_path):
    pages = {
        "http://A/": "x" * 1000
        + links("dead", "one", "slow", "http://hub/#a", "unneeded"),
        "http://b/": links("thin", "http://hub/#b"),
        "http://long/": "x" * 5001 + links("unneeded"),
        "http://A/one": "ação " * 50,
        "http://hub/": "hub " * 60,
        "http://b/thin": "little",
    }
    fake_web = FakeWeb(tmp_path / "journal", pages)
    fetch_log = AppendLog(spark, str(tmp_path / "log"), "page_fetches")
    websites = [
        "http://A/",
        "http://b/",
        "http://b/#again",
        "http://long/",
        "slow http",
    ]
    sites_df = create_df(spark, "website string", zip(websites))
    texts = collect_rows(LiveCrawl(fetch_log, Fetcher(fake_web)).site_texts(sites_df))

    assert [sub_pages for _, _, sub_pages in texts] == [2, 1, 1, 0, 0]
    assert "Link: http://A/one\nação ação" in texts[0][1] and texts[4][1] is None
    assert sorted(fake_web.requests()) == sorted(
        [*pages, "http://A/dead", "http://A/slow", "slow http"]
    )
    log_df = fetch_log.read()
    assert (
        len(set(collect_rows(log_df, "fetch_id")))
        == log_df.count()
        == len(fake_web.requests())
    )
    failures_df = log_df.filter("http_status IS DISTINCT FROM 200")
    assert collect_rows(failures_df, "url", "host", "http_status", "error_text") == [
        ("http://A/dead", "a", 404, None),
        ("http://A/slow", "a", None, "TimeoutError"),
        ("slow http", None, None, "TimeoutError"),
    ]


def test_later_rounds_fetch_only_missing_pages_and_rerun_retries_only_failures(
    spark, tmp_path
):
    pages = {f"http://a/{name}": "text " * 50 for name in ("one", "two", "unneeded")}
    pages["http://a/"] = "x" * 1000 + links("one", "dead", "gone", "two", "unneeded")
    fake_web = FakeWeb(tmp_path / "journal", pages)
    crawl = LiveCrawl(
        AppendLog(spark, str(tmp_path / "log"), "page_fetches"), Fetcher(fake_web)
    )
    sites_df = create_df(spark, "website string", [("http://a/",)])
    first_run, second_run = (
        [url[9:] for (url,) in collect_rows(crawl.fetch(sites_df), "url")]
        for _ in range(2)
    )
    assert (first_run, second_run) == (
        ["", "dead", "gone", "one", "two"],
        ["dead", "gone"],
    )


def test_replay_scans_recorded_pages_twice_regardless_of_round_count(spark, tmp_path):
    pages = {f"http://a/{name}": "text " * 50 for name in ("one", "two", "unneeded")}
    pages["http://a/"] = "x" * 1000 + links("one", "dead", "gone", "two", "unneeded")
    pages["http://a/b"] = links("two")
    fetches = [
        {"fetch_id": n, "url": url, "fetched_at": timestamp_at(), "html": html}
        for n, (url, html) in enumerate(pages.items())
    ]
    recorded_df = Dataset(spark, write_dataset(tmp_path, page_fetches=fetches)).table(
        "page_fetches"
    )
    crawl = LiveCrawl(
        AppendLog(spark, str(tmp_path / "log"), "page_fetches"),
        RecordedFetcher(recorded_df),
    )
    with written_tables() as writes:
        requested_df = crawl.fetch(
            create_df(spark, "website string", [("http://a/",), ("http://a/b",)])
        )
    assert [url[9:] for (url,) in collect_rows(requested_df, "url")] == [
        "",
        "b",
        "dead",
        "gone",
        "one",
        "two",
    ]
    written_dfs = [df for dfs in writes.values() for df in dfs]
    assert (
        sum(recorded_df.inputFiles()[0] in df.inputFiles() for df in written_dfs) == 2
    )


def test_fetch_partition_flushes_by_byte_size_without_truncating_pages(monkeypatch):
    monkeypatch.setattr(web_source, "FLUSH_BYTES", 1000)
    urls_pdf = pd.DataFrame(
        {"url": ["400", "5000", "300", "300", "400", "1"], "host": "h", "lane": 0}
    )
    chunks = web_source._fetch_partition(
        lambda url: Response(200, None, bytes(int(url))), 4, [urls_pdf]
    )
    assert [list(map(len, chunk.body)) for chunk in chunks] == [
        [400, 5000],
        [300, 300, 400],
        [1],
    ]


@pytest.fixture
def served(monkeypatch):
    """Stub HTTP requests with in-memory responses and record each request's path and timeout."""
    responses_by_path = {
        "/old": (301, "Location: /a b"),
        "/a%20b": (200, "Content-Type: text/html"),
        "/loop": (302, "Location: /loop"),
    }
    requests = []

    def fake_http_open(_, request):
        requests.append((request.selector, request.timeout))
        status, headers = responses_by_path.get(request.selector, (503, ""))
        response = urllib.response.addinfourl(
            io.BytesIO(b"body"), message_from_string(headers), request.full_url, status
        )
        response.msg = ""
        return response

    monkeypatch.setattr(urllib.request, "getproxies", dict)
    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", fake_http_open)
    return requests


def test_transport_follows_redirects_and_does_not_retry(served):
    assert HttpTransport()("http://a.example/old") == Response(
        200, "text/html", b"body"
    )
    assert HttpTransport()("http://a.example/é") == Response(503, None, b"body")
    assert served == [("/old", 10), ("/a%20b", 10), ("/%C3%A9", 10)]


def test_transport_rejects_redirect_loops_and_file_urls(served, tmp_path):
    (tmp_path / "private").write_text("not for a crawler")
    with pytest.raises(URLError, match="unknown url type"):
        HttpTransport()((tmp_path / "private").as_uri())
    with pytest.raises(URLError, match="loop"):
        HttpTransport()("http://a.example/loop")
