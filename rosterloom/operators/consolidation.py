"""Select the batch records to insert into the master table.

Migration keeps the last record per site key. Ingest keeps the first record per exact website, and
only if that website is not in the master. In both cases, records without a website share one key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.operators.batches import extract_legacy_records, filter_readable_files
from rosterloom.operators.duplicates import keep_first, keep_last
from rosterloom.primitives.keyed import first_per_key, lookup_join, union_all
from rosterloom.primitives.ordering import with_row_numbers
from rosterloom.primitives.scratch import materialize
from rosterloom.schemas import FIELDS, PERSON_FIELDS

FILE_ORDER = ("file_name", "record_no")
TOTAL_ROW_NAME = "*"


def deduplicate_legacy_records(
    legacy_files: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the last record per site key in the parsed legacy files, with the given fields."""
    records = extract_legacy_records(legacy_files).select(*FILE_ORDER, *fields)
    return keep_last(records, FILE_ORDER).select(records.columns)


def migration_counts(legacy_files: DataFrame, kept_records: DataFrame) -> DataFrame:
    """Count records read, kept and removed per readable file, plus a total row named ``*``."""
    missing_website = F.col("website").isNull().cast("int")
    source_records = extract_legacy_records(legacy_files)
    increments = union_all(
        [
            source_records.select(
                "file_name", F.lit(1).alias("read"), missing_website.alias("siteless")
            ),
            kept_records.select(
                "file_name",
                F.lit(1).alias("kept"),
                (-missing_website).alias("siteless"),
            ),
            filter_readable_files(legacy_files).select("file_name"),
        ]
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("read", "kept", "siteless")
    ]
    per_file = increments.groupBy("file_name").agg(*sums)
    total = per_file.agg(*sums).withColumn("file_name", F.lit(TOTAL_ROW_NAME))
    return per_file.unionByName(total).select(
        "file_name",
        F.col("read").alias("rows_read"),
        F.col("kept").alias("rows_kept"),
        (F.col("read") - F.col("kept")).alias("duplicates_removed"),
        F.col("siteless").alias("removed_without_site"),
    )


def find_new_records(records: DataFrame, master: DataFrame) -> DataFrame:
    """Return the first record for each website that is not in the master."""
    deduplicated = keep_first(records, FILE_ORDER).drop("copies")
    return lookup_join(
        deduplicated, master.select("website").distinct(), "website", "left_anti"
    )


def assign_row_ids(
    records: DataFrame, master: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Assign consecutive row ids in the given order, starting after the master's highest id."""
    max_row_id = master.agg(F.max("row_id")).first()[0] or 0
    return with_row_numbers(records, order_by, "row_id", start=max_row_id + 1)


def classify_ingest_records(records: DataFrame, master: DataFrame) -> DataFrame:
    """Classify each record as ``known``, ``added`` or ``repeat``.

    For a known record, also return the id of the first master row with the same website and the
    fields in which the record has a non-null value that differs from that row.
    """
    records = materialize(records.select(*FILE_ORDER, "website", *PERSON_FIELDS))
    record_position = F.struct(*FILE_ORDER)
    master_row = F.struct("row_id", *PERSON_FIELDS)
    candidates = union_all(
        [
            master.select("website", master_row.alias("stored")),
            records.select("website", record_position.alias("place")),
        ]
    )
    # Master rows have a null ``place``, so they sort before all batch records.
    first_per_website = first_per_key(
        candidates, ["website"], ["place", "stored.row_id"]
    )
    is_known = F.col("stored").isNotNull()
    differing_fields = (
        F.when(
            F.col(name).isNotNull() & ~F.col(name).eqNullSafe(F.col("stored")[name]),
            name,
        )
        for name in PERSON_FIELDS
    )
    decision = (
        F.when(is_known, "known")
        .when(record_position == F.col("place"), "added")
        .otherwise("repeat")
    )
    return lookup_join(records, first_per_website, "website").select(
        *FILE_ORDER,
        "website",
        decision.alias("decision"),
        "stored.row_id",
        F.when(is_known, F.concat_ws(",", *differing_fields)).alias("differing"),
    )
