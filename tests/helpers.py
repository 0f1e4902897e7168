"""Test helpers for building small DataFrames and inspecting results and query plans."""

import threading
import time
from collections import defaultdict
from contextlib import contextmanager
from unittest import mock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.datasets import build_arrow_table
from tests.expected import as_tuples

# Disable automatic broadcast joins and AQE partition coalescing so small inputs shuffle like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_table_df(spark, name, records):
    """Create a DataFrame with the named table's schema; columns missing from a record are null."""
    return spark.createDataFrame(build_arrow_table(name, records))


def collect_rows(result, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = as_tuples((result.select(*columns) if columns else result).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, expression, values):
    """Evaluate an expression over the string column ``value`` and return one result per input value."""
    df = create_df(spark, "n int, value string", enumerate(values))
    return [result for _, result in collect_rows(df, "n", expression)]


def plan_of(result):
    """Return the physical plan as a string. The plan is final once the result has been collected."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_tables():
    """Capture the DataFrames written as Parquet inside the block, keyed by thread ID."""
    dfs_by_thread = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        dfs_by_thread[threading.get_ident()].append(writer._df)
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield dfs_by_thread


def get_exchange_types(result):
    """Yield the schema, including nested fields, of each exchange in the physical plan."""
    plan = result._jdf.queryExecution().executedPlan()
    queue = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in queue:
        queue += [node.children().apply(n) for n in range(node.children().size())]
        if "Exchange" in node.nodeName():
            yield node.schema().catalogString()


def count_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes it writes."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_sc.listenerBus().waitUntilEmpty()
        # Status store updates are throttled, so wait and run a trivial job to flush finished tasks' metrics.
        time.sleep(0.2)
        spark.range(1).collect()
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_total_shuffle_bytes()
    with settings(spark, CLUSTER_LIKE_CONF):
        action()
    return get_total_shuffle_bytes() - baseline_bytes
