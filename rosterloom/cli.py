"""Consolidate, crawl, score and explore a roster of professors."""

import argparse
import inspect
import json
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from rosterloom.errors import RosterError
from rosterloom.functions.labels import is_pending
from rosterloom.learning.examples import home_texts
from rosterloom.learning.predictors import apply_saved_model
from rosterloom.operators import facets, selections
from rosterloom.operators.backlog import PAUSE_SECONDS
from rosterloom.operators.crawl import get_crawlable_sites
from rosterloom.operators.scoring import Scorer
from rosterloom.plans import batch_files, maintenance, repairing
from rosterloom.plans.crawling import LiveCrawl
from rosterloom.plans.enrichment import Enrichment
from rosterloom.primitives.outputs import write_output
from rosterloom.queries.catalog import QUERIES
from rosterloom.queries.workspace import Workspace
from rosterloom.session import build_session
from rosterloom.sources.append_log import AppendLog
from rosterloom.sources.batch_folder import read_folder, watch_folder
from rosterloom.sources.dataset import Dataset
from rosterloom.sources.keyed_table import Master
from rosterloom.sources.master_csv import read_master_csv, write_master_csv
from rosterloom.sources.model_service import LiveScorer
from rosterloom.sources.web import Fetcher, HttpTransport
from rosterloom.streaming.master_updates import ingest_files
from rosterloom.streaming.options import StreamOptions

log = logging.getLogger("rosterloom")

_SHARED_OPTIONS = {
    "master": {"required": True, "help": "folder of the master table"},
    "batches": {"required": True, "help": "folder of CSV batch files"},
    "data": {
        "required": True,
        "help": "dataset folder with the logs and settings tables",
    },
    "csv": {
        "required": True,
        "help": "folder for the master as CSV, replaced if it exists",
    },
    "header": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
        "help": "a header for web requests, such as User-Agent; may be repeated",
    },
    "reports": {
        "default": "reports",
        "help": "folder for reports (default: %(default)s)",
    },
    "rows": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status: 1 if the job refused to run."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except RosterError as error:
        log.error("%s", error)
        return 1
    return 0


def audit(spark: SparkSession, options: Namespace) -> None:
    """Validate every file in the batch folder and list the unreadable ones."""
    audited = batch_files.audit(read_folder(spark, options.batches), options.reports)
    audited.groupBy("kind", "status").count().orderBy("kind", "status").show()


def clean(spark: SparkSession, options: Namespace) -> None:
    """Clear hand-entered labels from the legacy files, in place."""
    batch_files.clean_folder(spark, options.batches, options.reports)


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Replace the master by the legacy files' last record per website."""
    master = Master(spark, options.master)
    batch_files.migrate_folder(
        spark, options.batches, options.csv, options.reports, master
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Add the new files' unseen websites to the master."""
    batch_files.ingest_folder(
        Master(spark, options.master), options.batches, options.reports
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest new files as they arrive."""
    files = watch_folder(spark, options.batches)
    master = Master(spark, options.master)
    ingest_files(
        files, master, StreamOptions(options.checkpoint, options.interval)
    ).awaitTermination()


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Replace the master by cleaning, migrating and ingesting the batch folder."""
    batch_files.rebuild_from_folder(
        Master(spark, options.master), options.batches, options.reports
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Replace the master by a master CSV or by a dataset's roster."""
    if options.from_csv:
        rows = read_master_csv(spark, options.from_csv)
    else:
        rows = Dataset(spark, options.from_data).master()
    Master(spark, options.master).replace(rows)


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the master as CSV, in row order."""
    write_master_csv(
        Master(spark, options.master).read().orderBy("row_id"), options.csv
    )


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch every website's home page and chosen links from the web into a fetch log."""
    sites = get_crawlable_sites(Master(spark, options.master).read())
    fetched = _build_live_crawl(spark, options, refresh=True).fetch(sites)
    fetched.groupBy("http_status").count().orderBy("http_status").show()


def enrich(spark: SparkSession, options: Namespace) -> None:
    """Crawl and score the pending rows. Run it again to continue after a stop."""
    work = Workspace(spark, options.data)
    master = Master(spark, options.master)
    crawl = _build_live_crawl(spark, options) if options.fetch_log else work.crawl()
    enrichment = Enrichment(
        crawl, _build_scorer(work, options), work.main_profile(), options.wave_rows
    )
    if options.recover:
        maintenance.merge_results(master, work.data.table("saved_results"))
    if options.batches:
        batch_files.ingest_folder(master, options.batches, options.reports)
    handled = enrichment.run(master, stop_at_quota=not options.continue_after_quota)
    handled.groupBy("status").count().orderBy("status").show()


def reset(spark: SparkSession, options: Namespace) -> None:
    """Back up the master, then clear every label and report."""
    maintenance.reset(Master(spark, options.master), options.backup)


def reopen(spark: SparkSession, options: Namespace) -> None:
    """Make the rows with hand-entered labels pending, or those whose home page has changed."""
    master = Master(spark, options.master)
    if options.changed_in:
        logs = map(
            Dataset(spark, options.changed_in).table, ("page_fetches", "model_calls")
        )
        maintenance.reset_stale_rows(master, *logs, options.reports)
    else:
        maintenance.reset_hand_labelled_rows(master)


def repair(spark: SparkSession, options: Namespace) -> None:
    """Correct websites, fill blank fields and recover paid answers from a dataset's logs."""
    master = Master(spark, options.master)
    table = Dataset(spark, options.data).table
    repairing.repair_websites(master, table("page_fetches"), options.reports)
    repairing.fill_missing_values(master, table("page_fetches"), options.reports)
    repairing.recover_answers(
        master, table("model_calls"), table("saved_results"), options.reset_at
    )


def filters(spark: SparkSession, options: Namespace) -> None:
    """Print the labels, areas and institutions that the master can be filtered by."""
    master = Master(spark, options.master).read()
    for facet in (facets.label_options, facets.area_options, facets.university_options):
        facet(master).orderBy("option_no").show(options.rows, truncate=False)


def explore(spark: SparkSession, options: Namespace) -> None:
    """Print the counts and rows that pass the filters, and one professor's report."""
    master = Master(spark, options.master).read()
    fits = [*(options.fit or ()), None] if options.unlabelled else options.fit
    chosen = [
        selections.Selection(
            0, fits, options.area, options.university, options.professor
        )
    ]
    selections.compute_selection_metrics(master, chosen).drop("selection_id").show()
    selections.list_selected_rows(master, chosen).drop("selection_id").orderBy(
        "row_id"
    ).show(options.rows, 40)
    if options.names:
        names = selections.list_name_options(master, chosen).orderBy("option_no")
        # As JSON, so that padding and line breaks in a name can be seen and typed again.
        for (name,) in names.select("professor").take(options.rows):
            print(json.dumps(name, ensure_ascii=False))
    if options.professor:
        selections.get_selection_detail(master, chosen).drop("selection_id").show(
            truncate=False, vertical=True
        )


def predict(spark: SparkSession, options: Namespace) -> None:
    """Rank the pending sites with a model that predict_high_fit or predict_report_score saved."""
    pending = Master(spark, options.master).read().filter(is_pending())
    sites = home_texts(pending, Workspace(spark, options.data).crawl()).drop("site")
    estimates = write_output(
        apply_saved_model(options.model, sites), options.reports, "estimates"
    )
    estimates.orderBy("estimate", ascending=False).show(options.rows, truncate=False)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a dataset, which stays unchanged."""
    function = QUERIES[options.name]
    writes = "work_dir" in inspect.signature(function).parameters
    result = function(spark, options.data, *([options.work_dir] if writes else []))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, 60)


def _build_live_crawl(
    spark: SparkSession, options: Namespace, refresh: bool = False
) -> LiveCrawl:
    blocked = Dataset(spark, options.data).table("blocked_domains")
    fetcher = Fetcher(HttpTransport(dict(options.header or ())))
    return LiveCrawl(
        AppendLog(spark, options.fetch_log, "page_fetches"),
        fetcher,
        blocked,
        refresh=refresh,
    )


def _build_scorer(work: Workspace, options: Namespace) -> Scorer:
    if options.replay:
        return work.scorer()
    try:
        complete = pkgutil.resolve_name(options.scorer)
    except (ImportError, AttributeError, ValueError) as error:
        raise RosterError(
            f"Cannot load the scorer {options.scorer}: {error}"
        ) from error
    models = work.data.table("scoring_models")
    return LiveScorer(complete, models, options.call_log, options.pause, options.lanes)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *shared: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        for name in shared:
            added.add_argument(f"--{name}", **_SHARED_OPTIONS[name])
        return added

    command(audit, "batches", "reports")
    command(clean, "batches", "reports")
    command(migrate, "batches", "master", "csv", "reports")
    command(ingest, "batches", "master", "reports")
    watching = command(watch, "batches", "master")
    watching.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    watching.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    command(rebuild, "batches", "master", "reports")
    source = command(load, "master").add_mutually_exclusive_group(required=True)
    source.add_argument("--from-csv", help="a master CSV file, or a folder of them")
    source.add_argument("--from-data", help="a dataset folder")
    command(export, "master", "csv")
    fetching = command(fetch, "master", "data", "header")
    fetching.add_argument(
        "--fetch-log", required=True, help="folder that the fetches are appended to"
    )
    _add_enrich_options(command(enrich, "master", "data", "reports", "header"))
    command(reset, "master").add_argument(
        "--backup", required=True, help="folder for the backup"
    )
    reopening = command(reopen, "master", "reports")
    reopening.add_argument(
        "--changed-in", help="dataset whose logs show which pages have changed"
    )
    mending = command(repair, "master", "data", "reports")
    mending.add_argument(
        "--reset-at", type=datetime.fromisoformat, help="ignore answers up to this time"
    )
    command(filters, "master", "rows")
    _add_explore_options(command(explore, "master", "rows"))
    predicting = command(predict, "master", "data", "reports", "rows")
    predicting.add_argument("--model", required=True, help="folder of the saved model")
    _add_query_options(command(query, "data", "rows"))
    return parser


def _add_enrich_options(parser: argparse.ArgumentParser) -> None:
    scorer = parser.add_mutually_exclusive_group(required=True)
    scorer.add_argument(
        "--scorer", help="module:function that takes a model name and a prompt"
    )
    scorer.add_argument(
        "--replay", action="store_true", help="answer from the dataset's calls"
    )
    add = parser.add_argument
    add("--batches", help="ingest this folder's new files first")
    add(
        "--recover", action="store_true", help="merge the dataset's saved results first"
    )
    add(
        "--fetch-log",
        help="crawl the live web and log to this folder, not the stored crawl",
    )
    add(
        "--call-log",
        default="model_calls",
        help="folder that live calls are appended to",
    )
    add(
        "--pause",
        type=float,
        default=PAUSE_SECONDS,
        help="seconds per site over all lanes",
    )
    add(
        "--lanes",
        type=int,
        help="tasks that call the model at once; by default up to one per core",
    )
    add(
        "--wave-rows",
        type=int,
        help="rows to crawl and score before the master is first saved",
    )
    add(
        "--continue-after-quota",
        action="store_true",
        help="defer only the site that it hits",
    )


def _add_explore_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--fit",
        action="append",
        help="a label to select; may be repeated (default: all)",
    )
    add("--unlabelled", action="store_true", help="select rows without a label")
    add(
        "--area",
        action="append",
        help="text that the area must contain; may be repeated",
    )
    add(
        "--university",
        action="append",
        help="an institution to select; may be repeated",
    )
    add(
        "--names",
        action="store_true",
        help="list the names to choose from, exactly as spelled",
    )
    add("--professor", help="the name whose full report to print")


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.epilog = "queries:\n" + "\n".join(
        f"  {n}\n      {q.__doc__}" for n, q in QUERIES.items()
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--work-dir", help="keep the tables, models and reports it makes here"
    )
