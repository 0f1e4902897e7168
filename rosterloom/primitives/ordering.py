"""Row numbers, running totals and previous values over groups of any size.

A plain window function sends a whole group to one task. Here the rows are range-partitioned into
evenly sized partitions, so a large group spans many tasks. Each partition is scanned independently.
The group that continues from the previous partition is then corrected with an offset aggregated
over the preceding partitions.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.primitives.keyed import last_per_key
from rosterloom.primitives.scratch import materialize
from rosterloom.primitives.settings import get_shuffle_partitions


class RunningAggregate(NamedTuple):
    """A per-row value, its aggregate function, and functions to merge ``(later, earlier)`` partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge_columns: Callable[[Column, Column], Column]
    merge_values: Callable[[Any, Any], Any]


def running_sum(value: Column) -> RunningAggregate:
    """Sum a numeric or boolean column over the preceding rows. The result is 0 if there are none."""
    return RunningAggregate(
        value.cast("bigint"),
        F.sum,
        lambda later, earlier: F.zeroifnull(later) + F.zeroifnull(earlier),
        lambda later, earlier: later + earlier,
    )


def running_last(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows. The result is null if there is none."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        lambda later, earlier: earlier if later is None else later,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows with the same ``keys``.

    ``order_by`` is ascending and must be unique within each group.
    """
    window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_slice")
        .withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
    )
    join_key = F.struct("_slice", *keys)
    offsets_df = rows.sparkSession.createDataFrame(
        _compute_partition_offsets(partitioned_df, keys, order_by, aggregates)
    )
    offsets_df = F.broadcast(
        offsets_df.select(
            join_key.alias("_into"), F.struct(*aggregates).alias("_carry")
        )
    )
    merged_cols = {
        name: agg.merge_columns(F.col(name), F.col("_carry")[name])
        for name, agg in aggregates.items()
    }
    return (
        partitioned_df.join(offsets_df, join_key == F.col("_into"), "left")
        .withColumns(merged_cols)
        .drop("_slice", "_into", "_carry")
    )


def with_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, per group or across the whole DataFrame.

    Without ``keys``, rows are numbered within sorted range partitions, so they are shuffled only once.
    """
    if keys:
        numbered_df = with_running_aggregates(
            rows, keys, order_by, **{output_col: running_sum(F.lit(1))}
        )
        return numbered_df.withColumn(output_col, F.col(output_col) + start)
    partitioned_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id], start = start - first_id, start + row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return partitioned_df.withColumn(output_col, F.col(output_col) + offset).drop(
        "_slice"
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> pa.Table:
    """For each partition, return the previous partition's last group and its cumulative aggregates.

    Collects one row per partition, so the size depends on the partition count, not the data volume.
    """
    inclusive_cols = [
        agg.merge_columns(agg.value, F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    last_rows_df = last_per_key(
        partitioned_df.select("_slice", *keys, *order_by, *inclusive_cols),
        ["_slice"],
        [*keys, *order_by],
    )
    table = last_rows_df.drop(*order_by).toArrow().sort_by("_slice")
    last_rows = table.to_pylist()
    for previous, current in pairwise(last_rows):
        if all(previous[key] == current[key] for key in keys):
            current.update(
                {
                    name: agg.merge_values(current[name], previous[name])
                    for name, agg in aggregates.items()
                }
            )
    offsets = [
        {**previous, "_slice": current["_slice"]}
        for previous, current in pairwise(last_rows)
    ]
    return pa.Table.from_pylist(offsets, table.schema)
