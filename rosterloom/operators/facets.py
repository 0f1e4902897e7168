"""Dashboard filter options and row counts by university and research tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import (
    DISPLAY_ORDER,
    is_high_fit,
    is_pending,
    label_rank,
)
from rosterloom.functions.text import split_area_tags, null_to_empty, strip
from rosterloom.primitives.ordering import with_row_numbers

WILDCARD = "*"


def university_name() -> Column:
    """Return the trimmed university name used as a grouping key, or an empty string if missing."""
    return null_to_empty(strip("universidade")).alias("university")


def fit_count_aggregates() -> list[Column]:
    """Return the dashboard's aggregates: total, high-fit and pending row counts."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if(is_high_fit()).alias("high_fit_rows"),
        F.count_if(is_pending()).alias("pending_rows"),
    ]


def label_options(master: DataFrame) -> DataFrame:
    """Return the distinct labels: known ones in display order, then the rest by first occurrence."""
    rank = F.coalesce(
        label_rank(F.col("fit"), DISPLAY_ORDER), F.lit(len(DISPLAY_ORDER) + 1)
    )
    labels = master.groupBy("fit").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("row_count")
    )
    numbered = with_row_numbers(
        labels.withColumn("rank", rank), ["rank", "first_row_id"], "option_no"
    )
    return numbered.select("option_no", "fit", "row_count")


def area_options(master: DataFrame) -> DataFrame:
    """Return the distinct research tags, numbered in sort order, with their row counts."""
    tags = master.select(
        F.explode(split_area_tags(_column_or_null(master, "area"))).alias("tag")
    )
    tag_counts = tags.groupBy("tag").agg(F.count("*").alias("row_count"))
    return with_row_numbers(tag_counts, ["tag"], "option_no").select(
        "tag", "option_no", "row_count"
    )


def university_options(master: DataFrame) -> DataFrame:
    """Return the distinct trimmed university names, numbered in sort order, with their row counts.

    ``unreachable_rows`` counts the whitespace-padded rows that an exact-match filter would miss.
    """
    raw_name = _column_or_null(master, "universidade")
    university_counts = (
        master.filter(raw_name.isNotNull())
        .groupBy(strip(raw_name).alias("university"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(raw_name != strip(raw_name)).alias("unreachable_rows"),
        )
    )
    numbered = with_row_numbers(university_counts, ["university"], "option_no")
    return numbered.select("university", "option_no", "row_count", "unreachable_rows")


def build_fit_cube(master: DataFrame) -> DataFrame:
    """Aggregate counts by university and tag, by university, by tag and overall.

    A plain cube would count a row once per tag in the grouping sets that omit the tag. Instead, each
    row is exploded into one row per tag plus one with a null tag, and only university is rolled up.
    """
    non_empty_tags = F.array_remove(split_area_tags("area"), "")
    tags = F.when(F.size(non_empty_tags) > 0, non_empty_tags).otherwise(
        F.array(F.lit(""))
    )
    tag = F.explode(F.array_append(tags, F.lit(None).cast("string"))).alias("tag")
    finest_grain = master.select(university_name(), "fit", tag).groupBy(
        "university", "tag"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("total_rows", "high_fit_rows", "pending_rows")
    )
    cube = (
        finest_grain.agg(*fit_count_aggregates())
        .groupingSets([["university", "tag"], ["tag"]], "university", "tag")
        .agg(*sums)
    )
    by_university = F.col("university").isNotNull()
    by_tag = F.col("tag").isNotNull()
    grain = (
        F.when(by_university & by_tag, "both")
        .when(by_university, "university")
        .when(by_tag, "tag")
        .otherwise("total")
    )
    return cube.select(grain.alias("grain"), "*").fillna(
        WILDCARD, ["university", "tag"]
    )


def _column_or_null(master: DataFrame, col_name: str) -> Column:
    return F.col(col_name) if col_name in master.columns else F.lit(None).cast("string")
