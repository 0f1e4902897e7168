"""Queries over crawl data: host health, page changes, redirects and the link graph."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.operators import fetch_log, link_graph
from rosterloom.operators.crawl import get_crawlable_sites
from rosterloom.queries.workspace import Workspace
from rosterloom.sources.dataset import Dataset


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch failures, refused requests and latency per host."""
    return fetch_log.summarize_host_health(
        Dataset(spark, data_dir).table("page_fetches")
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fetch latency percentiles per host, for tuning the timeout."""
    return fetch_log.estimate_latency_percentiles(
        Dataset(spark, data_dir).table("page_fetches")
    )


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct pages and hosts crawled."""
    return fetch_log.estimate_crawl_coverage(
        Dataset(spark, data_dir).table("page_fetches")
    )


def approx_top_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently linked hosts as candidates for the blocklist."""
    return fetch_log.find_frequent_link_hosts(
        Dataset(spark, data_dir).table("page_fetches")
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broken link targets and the number of pages that still link to each."""
    return fetch_log.find_broken_links(Dataset(spark, data_dir).table("page_fetches"))


def changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each refetch of a page as a text change, a markup change or unchanged."""
    return fetch_log.detect_page_changes(Dataset(spark, data_dir).table("page_fetches"))


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graded rows whose home page text changed after it was scored."""
    dataset = Dataset(spark, data_dir)
    return fetch_log.find_stale_reports(
        *map(dataset.table, ("roster", "page_fetches", "model_calls"))
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each website to its final URL, identifying redirect loops and shared targets."""
    dataset = Dataset(spark, data_dir)
    resolved = link_graph.follow_redirects(
        get_crawlable_sites(dataset.table("roster")), dataset.table("redirects")
    )
    return resolved.select("website", "outcome", "hops", "final_url", "sites_at_target")


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored page reachable from a home page, with its click depth."""
    dataset = Dataset(spark, data_dir)
    return link_graph.compute_click_depths(
        get_crawlable_sites(dataset.table("roster")), dataset.table("page_fetches")
    )


def page_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every current page."""
    return link_graph.compute_page_rank(Dataset(spark, data_dir).table("page_fetches"))


def research_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster professors whose home pages link to the same lab, group or project pages."""
    workspace = Workspace(spark, data_dir)
    crawl = workspace.crawl()
    home_pages = crawl.parsed_homes(get_crawlable_sites(workspace.data.table("roster")))
    return link_graph.cluster_sites_by_shared_links(
        home_pages, crawl.link_decisions(home_pages), crawl.fetches
    )
