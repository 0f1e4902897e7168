"""Build shortlists from graded rows: top matches, contacts and label conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_graded, is_high_fit, label_rank
from rosterloom.functions.reports import extract_report_score, extract_stated_grade
from rosterloom.functions.text import extract_email_addresses
from rosterloom.functions.urls import is_crawlable
from rosterloom.operators.facets import university_name
from rosterloom.primitives.keyed import expand_struct_once, first_per_key, top_n_per_key


def rank_top_matches(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each institution's top high-fit rows by grade and score, deduplicated by crawlable website."""
    rows = master.filter(is_high_fit()).select(
        university_name(),
        F.when(~is_crawlable(), F.col("row_id")).alias("alone"),
        "row_id",
        "professor",
        "website",
        "fit",
        extract_report_score("justificativa").alias("score"),
    )
    order_by = [label_rank(F.col("fit")), -F.coalesce("score", F.lit(-1)), "row_id"]
    deduplicated = first_per_key(rows, ["university", "website", "alone"], order_by)
    return top_n_per_key(deduplicated, ["university"], order_by, top_n).select(
        "university", "place", "row_id", "professor", "website", "fit", "score"
    )


def extract_contacts(master: DataFrame) -> DataFrame:
    """Return the distinct email addresses of the high-fit rows, each with its best-ranked row."""
    address = F.explode(extract_email_addresses("email")).alias("address")
    rows = master.filter(is_high_fit()).select(
        address, "row_id", "professor", "universidade", "fit"
    )
    order_by = [label_rank(F.col("fit")), "row_id"]
    return first_per_key(rows, ["address"], order_by, F.count("*").alias("row_count"))


def find_label_conflicts(master: DataFrame) -> DataFrame:
    """Return the graded rows whose label differs from the final grade stated in their report."""
    stated_fit = expand_struct_once(
        F.struct(extract_stated_grade("justificativa").alias("stated_fit"))
    )
    return (
        master.filter(is_graded())
        .select("*", stated_fit)
        .filter(F.col("stated_fit") != F.col("fit"))
        .withColumn("score", extract_report_score("justificativa"))
        .select("row_id", "website", "fit", "stated_fit", "score")
    )
