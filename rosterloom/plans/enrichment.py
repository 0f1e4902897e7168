"""The main pipeline: crawl and score the pending rows, then store their labels and reports."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.errors import RosterError
from rosterloom.functions.labels import is_pending
from rosterloom.functions.urls import is_crawlable
from rosterloom.operators.crawl import StoredCrawl, get_crawlable_sites
from rosterloom.operators.outcomes import apply_verdicts, has_result
from rosterloom.operators.scoring import (
    Profile,
    Scorer,
    has_enough_content,
    get_skipped_verdicts,
    prefilter_by_website,
)
from rosterloom.plans import batch_files, maintenance
from rosterloom.plans.crawling import LiveCrawl
from rosterloom.primitives.keyed import union_all
from rosterloom.primitives.ordering import with_running_aggregates, running_sum
from rosterloom.primitives.scratch import AppendableScratchTable, materialize
from rosterloom.schemas import RESULT_FIELDS
from rosterloom.sources.keyed_table import Master

log = logging.getLogger(__name__)

_VERDICT_COLUMNS = ("website", "status", *RESULT_FIELDS)


@dataclass(frozen=True)
class Enrichment:
    """Crawls the websites of pending rows and scores them against a candidate profile.

    Each website is crawled and scored once, even if several pending rows share it. Every run reads
    the current state of the master, so a rerun resumes an interrupted run and retries failures.
    Each run returns the rows that were pending, with their ``status``.

    Rows are crawled, scored and saved in batches, in row order. A batch holds ``wave_rows`` crawlable
    rows (default: the crawl's own ``wave_rows``), or a quarter of the crawlable rows already
    processed if that is larger.
    """

    crawl: StoredCrawl | LiveCrawl
    scorer: Scorer
    profile: Profile = Profile()
    wave_rows: int | None = None

    def __post_init__(self):
        if self.scorer is None:
            raise RosterError(
                "No scorer is configured, so there is nothing to grade sites with."
            )

    def run(self, master: Master, stop_at_quota: bool = False) -> DataFrame:
        """Process the pending rows and upsert each batch's results into the master.

        By default, a quota error defers only the affected website. With ``stop_at_quota`` it ends
        the run, and results are saved only for the rows before the first affected row.
        """
        pending_df = materialize(master.read().filter(is_pending()))
        return self.handle(
            pending_df,
            lambda completed_df: master.upsert(completed_df.drop("status")),
            stop_at_quota,
        )

    def ingest_and_run(
        self,
        master: Master,
        batch_dir: str,
        reports_dir: str,
        stop_at_quota: bool = False,
    ) -> DataFrame:
        """Ingest the new batch files into the master, save it, then call ``run``."""
        batch_files.ingest_folder(master, batch_dir, reports_dir)
        return self.run(master, stop_at_quota)

    def resume(self, master: Master, saved_results_df: DataFrame) -> DataFrame:
        """Merge the results logged by earlier runs, then call ``run`` on the remaining rows."""
        maintenance.merge_results(master, saved_results_df)
        return self.run(master)

    def handle(
        self,
        pending_df: DataFrame,
        save_batch: Callable[[DataFrame], None],
        stop_at_quota: bool = False,
    ) -> DataFrame:
        """Process the pending rows and return them with their statuses and results.

        ``save_batch`` is called with each batch's rows that have a result. If the scorer answered
        for a site after its rows were last saved or reset, that verdict is reused, so the site is
        not crawled or billed again.
        """
        verdicts = AppendableScratchTable(pending_df.sparkSession)
        processed = AppendableScratchTable(pending_df.sparkSession)
        cached_df = self.scorer.paid_verdicts(
            get_crawlable_sites(pending_df, F.max("saved_at").alias("saved_at"))
        )
        known_df = (
            None
            if cached_df is None
            else verdicts.add(cached_df.select(*_VERDICT_COLUMNS))
        )
        crawl = self.crawl.for_one_run()
        for batch_df, remaining_df in _iter_batches(
            pending_df, self.wave_rows or crawl.wave_rows
        ):
            sites_df = get_crawlable_sites(batch_df, F.min("row_id").alias("position"))
            if known_df is not None:
                sites_df = materialize(
                    sites_df.join(
                        prefilter_by_website(known_df, batch_df), "website", "left_anti"
                    )
                )
            latest_df = verdicts.add(
                self._verdicts(materialize(crawl.site_texts(sites_df)), stop_at_quota)
            )
            known_df = verdicts.read()
            stop_row_id = (
                _first_deferred_row(sites_df, latest_df) if stop_at_quota else None
            )
            results_df = processed.add(
                apply_verdicts(
                    batch_df, prefilter_by_website(known_df, batch_df), stop_row_id
                )
            )
            completed_df = results_df.filter(has_result())
            if completed_count := completed_df.count():
                save_batch(completed_df)
            log.info("Stored results for %d rows", completed_count)
            if stop_row_id is not None:
                log.warning(
                    "Quota ran out at row %d; the rest stays pending", stop_row_id
                )
                processed.add(remaining_df.withColumn("status", F.lit("not_reached")))
                break
        return processed.read()

    def _verdicts(self, texts_df: DataFrame, stop_at_quota: bool) -> DataFrame:
        requests_df = texts_df.filter(has_enough_content()).withColumn(
            "prompt", self.profile.prompt()
        )
        scored_df = self.scorer.score(requests_df, stop_at_quota)
        return union_all([scored_df, get_skipped_verdicts(texts_df)]).select(
            *_VERDICT_COLUMNS
        )


def _iter_batches(
    pending_df: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``(batch, remaining rows)`` pairs. Rows are stored sorted, so each batch reads only its own range."""
    if (crawlable_count := pending_df.filter(is_crawlable()).count()) <= batch_size:
        yield pending_df, pending_df.limit(0)
        return
    queue_df = materialize(
        with_running_aggregates(
            pending_df, [], ["row_id"], _ahead=running_sum(is_crawlable())
        )
    )
    offset, start = F.col("_ahead"), 0
    while start <= crawlable_count:
        end = start + max(batch_size, start // 4)
        if end == crawlable_count:
            # Include any trailing non-crawlable rows in the last batch.
            end += 1
        unprocessed_df = queue_df.filter(offset >= start)
        yield unprocessed_df.filter(offset < end).drop("_ahead"), unprocessed_df.filter(
            offset >= end
        ).drop("_ahead")
        start = end


def _first_deferred_row(sites_df: DataFrame, verdicts_df: DataFrame) -> int | None:
    deferred_df = sites_df.join(
        verdicts_df.filter(F.col("status") == "deferred"), "website"
    )
    return deferred_df.agg(F.min("position")).first()[0]
