"""Check every query against its reference SQL, brute-force implementation or error bounds on three datasets."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterloom.queries.catalog import QUERIES
from tests import bounds
from tests.expected import (
    BRUTE_FORCE,
    REFERENCE_SQL,
    as_tuples,
    assert_same_rows,
    run_sql,
)
from tests.helpers import CLUSTER_LIKE_CONF, plan_of, written_tables


@pytest.fixture(scope="module")
def datasets(spark, data_dir, odd_dir, empty_dir):
    """Map each dataset name to its session and directory.

    The edge-case ("odd") dataset runs without partition coalescing or broadcast joins, in a time zone far from UTC.
    """
    cluster_like_session = spark.newSession()
    for key, value in {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        cluster_like_session.conf.set(key, value)
    return {
        "sample": (spark, data_dir),
        "odd": (cluster_like_session, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def runs(request, datasets):
    """Submit the selected queries to a thread pool, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        result_df = QUERIES[name](*datasets[dataset])
        step_dfs = [*writes_by_thread.pop(threading.get_ident(), ()), result_df]
        return result_df.toArrow(), "\n".join(map(plan_of, step_dfs))

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with written_tables() as writes_by_thread, ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_query(runs, datasets, name, dataset):
    table, plan = runs[name, dataset].result()
    query = QUERIES[name]
    rows = as_tuples(table)
    data_dir = datasets[dataset][1]
    assert rows or dataset == "empty"
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if query in REFERENCE_SQL:
        expected = run_sql(REFERENCE_SQL[query], data_dir)
        assert (table.schema.names, table.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert_same_rows(rows, as_tuples(expected))
    elif query in BRUTE_FORCE:
        assert_same_rows(rows, list(BRUTE_FORCE[query](data_dir)))
    else:
        getattr(bounds, name)(rows, data_dir)
