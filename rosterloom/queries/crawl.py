"""Queries over the stored crawl: page text, links and the combined text of each professor's site."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.operators import pages
from rosterloom.operators.crawl import StoredCrawl, get_crawlable_sites
from rosterloom.operators.scoring import PROMPT_CONTENT_CHARS
from rosterloom.plans import crawling
from rosterloom.queries.workspace import Workspace
from rosterloom.sources.dataset import Dataset


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible text of every current page."""
    pages_df = pages.get_current_pages(Dataset(spark, data_dir).table("page_fetches"))
    return pages_df.select("url", "text", "text_chars")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links and their anchor text in document order, excluding menus and footers."""
    pages_df = pages.get_current_pages(
        Dataset(spark, data_dir).table("page_fetches"), with_links=True
    )
    return pages.explode_links(pages_df.select("url", *pages.LINK_COLUMNS))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every link to an absolute URL, with its host and path."""
    links_df = pages.build_link_table(Dataset(spark, data_dir).table("page_fetches"))
    return links_df.select("url", "link_no", "target", "netloc", "path")


def fetch_home_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each website's home page in the stored crawl, with its size class and link budget."""
    data = Dataset(spark, data_dir)
    home_pages_df = StoredCrawl(data.table("page_fetches")).home_pages(
        get_crawlable_sites(data.table("roster"))
    )
    return home_pages_df.select(
        "website", "fetch_id", "outcome", "text_chars", "size_class", "link_budget"
    )


def link_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawler may follow each home page link, and why."""
    crawl, home_pages_df = _load_crawl_and_homes(spark, data_dir)
    return crawl.link_decisions(home_pages_df).select(
        "website", "link_no", "target", "decision"
    )


def followed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's sub-pages: the first relevant links whose targets contain enough text."""
    crawl, home_pages_df = _load_crawl_and_homes(spark, data_dir)
    return crawl.sub_pages(home_pages_df).select(
        "website", "slot", "link_no", "target", "anchor", "text_chars"
    )


def crawl_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests of an iterative crawl that fetches only as many pages per round as a site still needs."""
    crawl, home_pages_df = _load_crawl_and_homes(spark, data_dir)
    return crawl.request_rounds(home_pages_df).select(
        "website", "link_no", "target", "round_no", "outcome"
    )


def crawl_sites(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each website's home page and selected sub-pages as a single text for scoring."""
    workspace = Workspace(spark, data_dir, work_dir)
    return crawling.write_site_texts(
        workspace.data.table("roster"), workspace.crawl(), workspace.folder
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the URLs that are missing from the stored crawl and could change a site's text."""
    workspace = Workspace(spark, data_dir, work_dir)
    return crawling.write_fetch_list(
        workspace.data.table("roster"), workspace.crawl(), workspace.folder
    )


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and a preview of each site's model input, flagging low-quality text."""
    workspace = Workspace(spark, data_dir)
    return crawling.audit_extraction(workspace.data.table("roster"), workspace.crawl())


def prompt_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each followed sub-page fits in the prompt, to identify wasted fetches."""
    crawl, home_pages_df = _load_crawl_and_homes(spark, data_dir)
    sections_df = crawl.section_coverage(home_pages_df, PROMPT_CONTENT_CHARS)
    return sections_df.select(
        "website", "slot", "target", "section_chars", "chars_read"
    )


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per link keyword, the links followed and how many led to a retained page."""
    crawl, home_pages_df = _load_crawl_and_homes(spark, data_dir)
    return crawl.keyword_yield(home_pages_df)


def _load_crawl_and_homes(
    spark: SparkSession, data_dir: str
) -> tuple[StoredCrawl, DataFrame]:
    workspace = Workspace(spark, data_dir)
    crawl = workspace.crawl()
    return crawl, crawl.parsed_homes(
        get_crawlable_sites(workspace.data.table("roster"))
    )
