"""Find, remove and merge duplicate rows for the same professor."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_graded
from rosterloom.functions.text import (
    normalize_person_name,
    extract_email_addresses,
    null_to_false,
    strip,
)
from rosterloom.functions.urls import is_crawlable, site_key
from rosterloom.primitives.components import label_components
from rosterloom.primitives.keyed import first_per_key, last_per_key, lookup_join
from rosterloom.primitives.scratch import materialize
from rosterloom.schemas import FIELDS, PERSON_FIELDS, RESULT_FIELDS


def keep_first(
    rows: DataFrame, order: Sequence[str] = ("row_id",), keep_siteless: bool = False
) -> DataFrame:
    """Deduplicate by exact website, keeping the first row and adding the group size as ``copies``.

    Rows without a website are treated as duplicates of each other unless ``keep_siteless`` is set.
    """
    keyed = rows.withColumn("_own", _missing_website_key(order, keep_siteless))
    deduplicated = first_per_key(
        keyed, ["website", "_own"], order, F.count("*").alias("copies")
    )
    return deduplicated.select(*rows.columns, "copies")


def keep_last(
    rows: DataFrame, order: Sequence[str] = ("row_id",), keep_siteless: bool = False
) -> DataFrame:
    """Deduplicate by ``site_key``, keeping the last row and its original website; see ``keep_first``."""
    keyed = rows.withColumns(
        {"site_key": site_key(), "_own": _missing_website_key(order, keep_siteless)}
    )
    deduplicated = last_per_key(
        keyed, ["site_key", "_own"], order, F.count("*").alias("copies")
    )
    return deduplicated.select(*rows.columns, "site_key", "copies")


def merge_duplicates(master: DataFrame) -> DataFrame:
    """Merge rows by crawlable site key, taking each field's first non-blank value and the first grade."""
    row_id = F.col("row_id")
    group_keys = (F.when(is_crawlable(), site_key()), F.when(~is_crawlable(), row_id))
    first_non_blank = (
        F.min_by(name, F.when(strip(name) != "", row_id)).alias(name)
        for name in PERSON_FIELDS
    )
    graded_first_order = F.struct(~null_to_false(is_graded()), row_id)
    merged = master.groupBy(*group_keys).agg(
        F.min(row_id).alias("row_id"),
        F.count("*").alias("copies"),
        F.min_by("website", row_id).alias("website"),
        *first_non_blank,
        *(F.min_by(name, graded_first_order).alias(name) for name in RESULT_FIELDS),
    )
    return merged.select("row_id", "copies", *FIELDS)


def with_normalized_names(master: DataFrame) -> DataFrame:
    """Add normalized ``name`` and ``university`` columns, each null if missing or blank."""
    return master.withColumns(
        {
            "name": normalize_person_name("professor"),
            "university": normalize_person_name("universidade"),
        }
    )


def summarize_name_duplicates(master: DataFrame) -> DataFrame:
    """Return the last row id, row count and website count of each row's (name, university) group."""
    is_incomplete = F.col("name").isNull() | F.col("university").isNull()
    person_key = F.struct(
        "name", "university", F.when(is_incomplete, F.col("row_id")).alias("alone")
    )
    keyed = materialize(
        with_normalized_names(master).select(
            "row_id", "website", person_key.alias("person")
        )
    )
    group_stats = keyed.groupBy("person").agg(
        F.max("row_id").alias("kept_row_id"),
        F.count("*").alias("copies"),
        F.count_distinct("website").alias("websites"),
    )
    return lookup_join(keyed, group_stats, "person").select(
        "row_id", "kept_row_id", "copies", "websites"
    )


def find_duplicate_clusters(master: DataFrame) -> DataFrame:
    """Cluster rows into connected components linked by shared site keys or email addresses."""
    node = F.col("row_id").alias("node")
    sites = master.filter(is_crawlable()).select(node, site_key().alias("site"))
    emails = master.select(
        node, F.explode(extract_email_addresses("email")).alias("address")
    )
    match_keys = sites.unionByName(emails, allowMissingColumns=True).select(
        "node", F.struct("site", "address").alias("value")
    )
    return label_components(master.select(node), match_keys).toDF(
        "row_id", "cluster_id", "cluster_size"
    )


def _missing_website_key(order: Sequence[str], keep_siteless: bool) -> Column:
    """Return an extra key that keeps rows without a website distinct if ``keep_siteless`` is set."""
    return (
        F.when(F.col("website").isNull(), F.struct(*order))
        if keep_siteless
        else F.lit(0)
    )
