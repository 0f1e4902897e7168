"""Streaming jobs that keep the master table and its derived tables up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions.labels import is_pending
from rosterloom.operators.batches import classify_file, extract_new_records
from rosterloom.operators.consolidation import FILE_ORDER, assign_row_ids
from rosterloom.operators.csv_text import parse_files
from rosterloom.operators.facets import fit_count_aggregates, university_name
from rosterloom.operators.results import RESULT_ORDER, get_updated_rows
from rosterloom.plans.enrichment import Enrichment
from rosterloom.plans.maintenance import merge_results
from rosterloom.primitives.keyed import first_per_key, lookup_join, union_all
from rosterloom.primitives.scratch import materialize, materialize_with_aggregate
from rosterloom.schemas import RESULT_FIELDS
from rosterloom.sources.keyed_table import KeyedTable, Master, with_managed_columns
from rosterloom.streaming.options import StreamOptions

ARRIVAL_ORDER = ("arrived_at", *FILE_ORDER)


def ingest_files(
    files: DataFrame, master: Master, options: StreamOptions
) -> StreamingQuery:
    """Insert unseen websites from incoming batch files of kind ``new`` into the master table.

    ``files`` comes from ``watch_folder`` or from a streamed ``batch_files`` table.

    The record with the earliest arrival time wins. If its file is delivered late, it replaces the
    row this stream previously inserted for that website. Other master rows are never modified.
    """

    def upsert_batch(batch: DataFrame, _: int) -> None:
        master_df = master.read()
        upserts, count = materialize_with_aggregate(
            _resolve_upsert_records(batch, master_df), F.count("*")
        )
        if count:
            is_new = F.col("row_id").isNull()
            inserts = assign_row_ids(
                upserts.filter(is_new).drop("row_id"), master_df, ARRIVAL_ORDER
            )
            master.upsert(union_all([inserts, upserts.filter(~is_new)]))

    master.require()
    records = extract_new_records(parse_files(files.filter(classify_file() == "new")))
    return options.for_each_batch(
        records.withColumnRenamed("modified_at", "arrived_at"), upsert_batch
    )


def upsert_results(
    results: DataFrame, master: Master, options: StreamOptions
) -> StreamingQuery:
    """Merge saved results into the master table. A late result never overwrites a newer one."""
    master.require()
    return options.for_each_batch(
        results, lambda batch, _: merge_results(master, batch)
    )


def publish_fit_counts(
    results: DataFrame, master: Master, counts: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Merge each micro-batch of results into ``master`` and publish fit counts per university.

    The first batch after a start or restart recomputes all counts, so a replayed batch is not
    double-counted. Later batches incrementally update only the universities whose rows changed.
    """
    counts_initialized = False

    def publish_batch(batch: DataFrame, _: int) -> None:
        nonlocal counts_initialized
        if counts_initialized:
            master_df = master.read()
            updated_rows = materialize(
                get_updated_rows(master_df.withColumn("old_fit", F.col("fit")), batch)
            )
            master.upsert(updated_rows.drop("old_fit"))
            counts.upsert(_apply_count_deltas(counts.read(), updated_rows))
        else:
            merge_results(master, batch)
            counts.replace(_count_by_university(master.read()))
            counts_initialized = True

    master.require()
    return options.for_each_batch(results, publish_batch)


def enrich_rows(
    rows: DataFrame, enrichment: Enrichment, results: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Crawl and score incoming pending rows, and upsert the results into a table keyed by ``row_id``.

    Deferred rows and rows without a usable website get no result, so they stay pending.
    """

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        def save_results(completed: DataFrame) -> None:
            columns = ("row_id", "website", "status", *RESULT_FIELDS, *RESULT_ORDER)
            results.upsert(
                completed.select(
                    *columns, F.lit(batch_id).cast("bigint").alias("batch_id")
                )
            )

        pending = batch.dropDuplicates(["row_id"])
        if results.exists():
            # Skip rows saved by an interrupted attempt at this batch to avoid paying for them twice.
            saved = results.read().filter(F.col("batch_id") == batch_id)
            pending = pending.join(saved, "row_id", "left_anti")
        processed = enrichment.handle(materialize(pending), save_results)
        if not results.exists():
            save_results(processed.limit(0))

    return options.for_each_batch(
        with_managed_columns(rows).filter(is_pending()), enrich_batch
    )


def _count_by_university(rows: DataFrame) -> DataFrame:
    return rows.groupBy(university_name()).agg(*fit_count_aggregates())


def _apply_count_deltas(counts: DataFrame, updated_rows: DataFrame) -> DataFrame:
    """Return new counts for the affected universities, adding each ``fit`` and subtracting its ``old_fit``."""
    count_columns = counts.drop("university").columns
    increments = _count_by_university(updated_rows)
    decrements = _count_by_university(updated_rows.withColumn("fit", F.col("old_fit")))
    decrements = decrements.withColumns({name: -F.col(name) for name in count_columns})
    combined = union_all(
        [counts.join(increments, "university", "left_semi"), increments, decrements]
    )
    return combined.groupBy("university").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _resolve_upsert_records(records: DataFrame, master: DataFrame) -> DataFrame:
    """Return the records to upsert. One that replaces a row keeps its ``row_id`` and any saved result."""
    result_columns = (*RESULT_FIELDS, *RESULT_ORDER)
    earliest_records = with_managed_columns(
        materialize(first_per_key(records, ["website"], ARRIVAL_ORDER))
    )
    matched_rows = lookup_join(
        master, earliest_records.select("website"), "website", "left_semi"
    )
    # Rows not inserted by a stream have a null arrival time, so they sort before every incoming record.
    existing_by_website = matched_rows.groupBy("website").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "row_id", *result_columns)).alias("_holder")
    )
    existing = F.col("_holder")
    is_earlier = F.struct(*ARRIVAL_ORDER) < F.struct(
        *(f"_holder.{name}" for name in ARRIVAL_ORDER)
    )
    has_result = existing["saved_at"].isNotNull()
    result_exprs = {
        name: F.when(has_result, existing[name]).otherwise(F.col(name))
        for name in result_columns
    }
    return (
        lookup_join(earliest_records, existing_by_website, "website")
        .filter(existing.isNull() | is_earlier)
        .withColumns({"row_id": existing["row_id"], **result_exprs})
        .drop("_holder")
    )
