"""Tests for the size of the Arrow batches of HTML sent to Python workers. All pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterloom.operators import pages
from rosterloom.queries.catalog import QUERIES
from rosterloom.sources.dataset import Dataset
from tests.datasets import timestamp_at, write_dataset
from tests.helpers import collect_rows

PARSING_QUERIES = [
    "discover_professors",
    "crawl_frontier",
    "page_authority",
    "predict_report_score",
    "build_prompts",
    "enrich_master",
    "resolve_links",
    "stream_enrich_rows",
]


@pytest.fixture
def session(spark):
    """Return a session with Spark's default batch limits and one shuffle partition, so one task gets all pages."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    return new_session


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    html = '<a href="/lab">Ana Lima</a>' + "word " * 20_000
    return write_dataset(
        tmp_path_factory.mktemp("long"),
        roster=[{"row_id": n, "website": f"http://{n}"} for n in range(50)],
        page_fetches=[
            {
                "fetch_id": n,
                "url": f"http://{n}",
                "fetched_at": timestamp_at(),
                "html": html,
            }
            for n in range(50)
        ],
    )


def with_batch_size_check(parser_udf):
    parse = parser_udf.func

    def parse_with_size_check(html: pa.Array) -> pa.Array:
        if html.nbytes > 2 << 20:
            raise MemoryError(f"{html.nbytes} bytes of pages in one batch")
        return parse(html)

    return F.arrow_udf(parse_with_size_check, parser_udf.returnType)


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_parser_udf_batches_stay_within_size_limit(
    session, long_pages, monkeypatch, name
):
    monkeypatch.setattr(pages, "MIN_BYTES_PER_TASK", 0)
    for udf_name in ("visible_text", "text_and_links"):
        monkeypatch.setattr(
            pages, udf_name, with_batch_size_check(getattr(pages, udf_name))
        )
    QUERIES[name](session, long_pages).collect()


def test_batch_size_limit_applies_to_dataframe_from_another_session(
    session, long_pages, monkeypatch
):
    monkeypatch.setattr(
        pages, "visible_text", with_batch_size_check(pages.visible_text)
    )
    fetches_df = Dataset(session, long_pages).table("page_fetches")
    roster_df = (
        Dataset(session.newSession(), long_pages)
        .table("roster")
        .selectExpr("row_id", "website AS url")
    )
    result_df = pages.look_up_pages(roster_df, fetches_df)
    assert collect_rows(result_df, "row_id", "text_chars") == [
        (n, 100_008) for n in range(50)
    ]


def test_page_larger_than_batch_limit_is_not_truncated(session):
    pages_df = session.range(0, 3, 1, 1).selectExpr(
        "id", "repeat('x', IF(id = 1, 3000000, 5)) AS html"
    )
    assert collect_rows(pages.parse_pages(pages_df), "id", "text_chars") == [
        (0, 5),
        (1, 3_000_000),
        (2, 5),
    ]
