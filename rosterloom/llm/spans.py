"""Utilities for half-open document spans ``[start, end)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Merge overlapping or adjacent spans with the same ``keys``. Each group covers at most one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("is_apart", F.col("start") > previous_max_end).withColumn(
        "run",
        F.count_if("is_apart").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged = runs.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.drop("run")
