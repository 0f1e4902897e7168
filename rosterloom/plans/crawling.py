"""Jobs that crawl sites from the fetch log or the live web and write the inputs for scoring."""

import logging
from dataclasses import dataclass, field, replace
from itertools import count
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_pending
from rosterloom.functions.urls import strip_fragment
from rosterloom.operators.crawl import (
    StoredCrawl,
    get_crawlable_sites,
    diagnose_extraction,
)
from rosterloom.operators.link_rules import CrawlRules
from rosterloom.operators.pages import (
    extract_fetch_bodies,
    get_latest_fetch_outcomes,
    look_up_pages,
    parse_pages,
    prefilter_fetches,
)
from rosterloom.operators.scoring import Profile, build_prompts
from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.outputs import write_output
from rosterloom.primitives.scratch import (
    materialize,
    materialize_with_aggregate,
    scratch_scope,
)
from rosterloom.sources.append_log import AppendLog
from rosterloom.sources.web import Fetcher, RecordedFetcher

log = logging.getLogger(__name__)


def write_site_texts(
    master_df: DataFrame, crawl: StoredCrawl, output_dir: str
) -> DataFrame:
    """Write the text of every crawlable website."""
    return write_output(
        crawl.site_texts(get_crawlable_sites(master_df)), output_dir, "site_texts"
    )


def write_fetch_list(
    master_df: DataFrame, crawl: StoredCrawl, output_dir: str
) -> DataFrame:
    """Write the crawl frontier: the URLs that are missing from the stored crawl and should be fetched next."""
    home_pages_df = crawl.parsed_homes(get_crawlable_sites(master_df))
    return write_output(crawl.frontier(home_pages_df), output_dir, "fetch_list")


def write_scoring_requests(
    master_df: DataFrame, crawl: StoredCrawl, profiles: list[Profile], output_dir: str
) -> DataFrame:
    """Write the ready prompts for pending sites. Returns all prompts, including those not ready."""
    texts_df = materialize(
        crawl.site_texts(get_crawlable_sites(master_df.filter(is_pending())))
    )
    prompts_df = build_prompts(texts_df, profiles)
    is_ready = F.col("status") == "ready"
    return write_output(prompts_df.filter(is_ready), output_dir, "requests").union(
        prompts_df.filter(~is_ready)
    )


def audit_extraction(master_df: DataFrame, crawl: StoredCrawl) -> DataFrame:
    """Check each site's extracted text and log the number of sites per status."""
    sites_df = get_crawlable_sites(master_df, F.count("*").alias("roster_rows"))
    diagnostics_df = diagnose_extraction(crawl.site_texts(sites_df))
    statuses = ("fine", "very_short", "failed")
    audited_df, status_counts = materialize_with_aggregate(
        diagnostics_df.select(
            "website", "status", "content_chars", "preview", "roster_rows"
        ),
        F.struct(
            *(
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            )
        ),
    )
    log.info("Sites per extraction status: %s", status_counts.asDict())
    return audited_df


@dataclass(frozen=True)
class LiveCrawl:
    """Crawls the web, appending every request to ``fetch_log``.

    Home pages are fetched first. Each later round follows exactly as many links as remain in a
    site's link budget. A page whose latest logged fetch succeeded is reused unless ``refresh`` is
    set. Any other URL is requested at most once per run. A run covers the log entries with IDs
    greater than ``run_start``.
    """

    fetch_log: AppendLog
    fetcher: Fetcher | RecordedFetcher = field(default_factory=Fetcher)
    blocked_domains: DataFrame | None = None
    rules: CrawlRules = CrawlRules()
    refresh: bool = False
    run_start: int | None = None

    # Keep batches small: requests made ahead of scoring are wasted if the quota runs out.
    wave_rows: ClassVar[int] = 250

    def for_one_run(self) -> "LiveCrawl":
        """Return a crawl with ``run_start`` pinned, so that all its calls belong to the same run."""
        return (
            self
            if self.run_start is not None
            else replace(self, run_start=self.fetch_log.last_id())
        )

    def site_texts(self, sites_df: DataFrame) -> DataFrame:
        """Fetch any pages missing from the log and build each site's text."""
        self.fetch(sites_df)
        return self.stored().site_texts(sites_df)

    def fetch(self, sites_df: DataFrame) -> DataFrame:
        """Fetch the pages needed to build the sites' texts. Returns this run's log entries."""
        crawl = self.for_one_run()
        with scratch_scope(sites_df.sparkSession):
            crawl._fetch_in_rounds(sites_df)
        return self.fetch_log.since(crawl.run_start)

    def stored(self) -> StoredCrawl:
        """Return a ``StoredCrawl`` over the current contents of the fetch log."""
        return StoredCrawl(self.fetch_log.read(), self.blocked_domains, self.rules)

    def _fetch_in_rounds(self, sites_df: DataFrame) -> None:
        """Fetch home pages, then links in rounds, tracking results in the queue to avoid rescanning the log."""
        self._request_homes(sites_df.select(strip_fragment("website").alias("url")))
        stored_crawl = self.stored()
        queue_df = stored_crawl.link_queue(stored_crawl.parsed_homes(sites_df)).drop(
            "target", "anchor"
        )
        fetcher = self.fetcher.prepared_for(queue_df)
        # Null means that the link still needs to be fetched.
        kept_col = F.when(self._is_settled(), self._is_kept()).alias("kept")
        queue_df = look_up_pages(queue_df, stored_crawl.fetches).select(
            *queue_df.columns, kept_col
        )
        is_due = F.row_number().over(
            Window.partitionBy("website").orderBy("link_no")
        ) <= F.col("link_budget")
        for round_number in count(1):
            queue_df, due_count = materialize_with_aggregate(
                queue_df.withColumn("due", is_due), F.count_if("due")
            )
            if not due_count:
                return
            log.info("Fetch round %d follows %d links", round_number, due_count)
            urls_df = queue_df.filter("due AND kept IS NULL").select("url")
            queue_df = self._still_queued(
                queue_df, self.fetch_log.append(fetcher.fetch(urls_df))
            )

    def _still_queued(self, queue_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
        """Return the links not yet due, for sites that have link budget left after this round."""
        pages_df = parse_pages(extract_fetch_bodies(fetched_df)).select(
            "url", self._is_kept().alias("_kept")
        )
        budget_used = F.count_if(F.col("due") & F.col("kept")).over(
            Window.partitionBy("website")
        )
        return (
            lookup_join(queue_df, pages_df, "url")
            .withColumn("kept", F.coalesce("kept", "_kept"))
            .withColumn("link_budget", F.col("link_budget") - budget_used)
            .filter("NOT due AND link_budget > 0")
            .drop("_kept")
        )

    def _request_homes(self, home_urls_df: DataFrame) -> None:
        outcomes_df = get_latest_fetch_outcomes(
            prefilter_fetches(self.fetch_log.read(), home_urls_df, "url")
        )
        urls_df = home_urls_df.distinct().join(
            outcomes_df.filter(self._is_settled()), "url", "left_anti"
        )
        self.fetch_log.append(self.fetcher.fetch(urls_df))

    def _is_settled(self) -> Column:
        return (F.col("fetch_id") > self.run_start) | (
            F.col("ok") & F.lit(not self.refresh)
        )

    def _is_kept(self) -> Column:
        return F.col("ok") & self.rules.is_substantial(F.col("text_chars"))
