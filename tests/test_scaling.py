"""Tests for skew handling and shuffle behavior, using small inputs configured to behave like large ones."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterloom.operators import link_rules, misspellings, pages, selections
from rosterloom.operators.selections import Selection, list_selected_rows
from rosterloom.primitives import components
from rosterloom.primitives.keyed import lookup_join, bloom_prefilter, top_n_per_key
from rosterloom.primitives.ordering import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from rosterloom.queries import crawl, explore, roster, web
from rosterloom.sources.dataset import Dataset
from tests.brute_force import common
from tests.datasets import timestamp_at, write_dataset
from tests.expected import as_tuples, assert_same_rows, compute_expected_rows
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    count_jobs,
    get_exchange_types,
    create_df,
    plan_of,
    collect_rows,
    settings,
    create_table_df,
    written_tables,
)


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


def test_running_aggregates_carry_across_partitions(spark):
    rng = random.Random(0)
    keys = [None] * 10 + ["hot"] * 10 + list("aiz")
    rows = [
        (n, rng.choice(keys), n if rng.random() < 0.02 else None) for n in range(600)
    ]
    value_col = F.col("value")
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        df = create_df(spark, "n int, key string, value int", rows)
        result_df = with_running_aggregates(
            df,
            ["key"],
            ["n"],
            total=running_sum(value_col),
            latest=running_last(value_col),
        )
    expected, seen = [], {key: [] for key in keys}
    for n, key, value in rows:
        expected.append(
            (n, key, value, sum(seen[key]), seen[key][-1] if seen[key] else None)
        )
        seen[key] += [] if value is None else [value]
    assert collect_rows(result_df) == expected
    partition_sizes_df = (
        spark.read.parquet(*result_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 60


def test_lookup_join_splits_skewed_key_against_aggregated_table(spark):
    id_col = F.col("id")
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        F.when(id_col % 3 == 0, 0).otherwise(id_col).alias("key"),
        F.xxhash64("id").alias("load"),
    )
    lookup_df = spark.range(1000).groupBy(id_col.alias("key")).count()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, small_partition_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = plan_of(top_n_per_key(df, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("Partial")


def test_connected_components_handles_long_chain_hub_and_small_groups(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1500), 1500)
    edges = [
        *itertools.pairwise(nodes[:600]),
        *((nodes[600], node) for node in nodes[600:1100]),
    ]
    edges += [tuple(rng.sample(nodes[1100:], 2)) for _ in range(200)]
    component_by_node = common.find_connected_components(dict(enumerate(edges)))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    components_df = components.connected_components(
        create_df(spark, "node bigint, parent bigint", edges)
    )
    assert collect_rows(components_df) == sorted(expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for index, left_char in enumerate(left, 1):
        prev_row, row = row, [index]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[column + 1] + 1,
                    prev_row[column] + (left_char != right_char),
                )
            )
    return row[-1]


def test_find_similar_names_matches_brute_force_at_any_name_length(spark, monkeypatch):
    monkeypatch.setattr(misspellings, "LONG_NAME_CHARS", 48)
    rng = random.Random(0)

    def add_typos(name):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "🔬"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    original_names = [
        "".join(rng.choices("abc", k=length)) for length in (2, 9, 47, 48, 49, 50, 91)
    ]
    people = [
        (str(len(name)), add_typos(name)) for name in original_names for _ in range(25)
    ]
    records = [
        {"row_id": n, "universidade": u, "professor": p}
        for n, (u, p) in enumerate(people)
    ]
    row_counts = Counter(person for person in people if person[1])
    expected = [
        (*a, b[1], distance, row_counts[a], row_counts[b])
        for a, b in itertools.combinations(sorted(row_counts), 2)
        if a[0] == b[0] and (distance := edit_distance(a[1], b[1])) <= 2
    ]
    assert (
        collect_rows(
            misspellings.find_similar_names(create_table_df(spark, "roster", records))
        )
        == expected
    )


def test_crawl_results_are_unchanged_without_broadcast_or_inlining(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(pages, "MAX_BROADCAST_URLS", 0)
    monkeypatch.setattr(link_rules, "MAX_INLINE_SUFFIXES", 0)
    for query in (crawl.link_decisions, crawl.crawl_sites):
        assert_same_rows(
            as_tuples(query(spark, odd_dir).toArrow()),
            compute_expected_rows(query, odd_dir),
        )


@pytest.mark.parametrize(
    "query", [crawl.crawl_sites, web.stale_reports, web.changed_pages]
)
def test_large_fetch_log_never_shuffles_page_bodies(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(pages, "MAX_BROADCAST_URLS", 0)
    monkeypatch.setattr(pages, "MIN_BYTES_PER_TASK", 0)
    with written_tables() as writes_by_thread:
        step_dfs = [query(spark, odd_dir), *itertools.chain(*writes_by_thread.values())]
    shuffled_columns = [
        columns for df in step_dfs for columns in get_exchange_types(df)
    ]
    assert shuffled_columns and not any(
        "html" in columns for columns in shuffled_columns
    )


def test_small_fetch_log_repartitions_requested_bodies_once(spark, odd_dir):
    with written_tables() as writes_by_thread:
        step_dfs = [
            crawl.crawl_sites(spark, odd_dir),
            *itertools.chain(*writes_by_thread.values()),
        ]
    assert (
        sum("html" in columns for df in step_dfs for columns in get_exchange_types(df))
        == 1
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(50_000), spark.range(4000), "id", max_cells=1000
    )
    assert (
        filtered_df.filter("id < 4000").count() == 4000 and filtered_df.count() < 4500
    )


def test_deletion_variants_of_repetitive_name_are_deduplicated(spark):
    name_df = create_df(
        spark, "university string, name string, id int", [("u", "-" * 90, 1)]
    )
    assert (
        misspellings._hash_signatures(
            misspellings._generate_deletion_variants(name_df)
        ).count()
        == 3
    )


def test_long_names_sharing_only_a_prefix_are_not_candidate_pairs(spark):
    suffixes = ("".join(random.Random(n).choices("abcdefgh", k=50)) for n in range(40))
    names = [("u", "professor " * 5 + suffix, n) for n, suffix in enumerate(suffixes)]
    names = create_df(spark, "university string, name string, id int", names)
    assert misspellings._generate_candidate_pairs(names).isEmpty()


def test_crawl_depth_limits_job_count_on_long_link_chain(spark, tmp_path):
    fetches = [
        {
            "fetch_id": n,
            "url": f"http://a/{n}",
            "fetched_at": timestamp_at(),
            "html": f"<a href={n + 1}><a href=0>",
        }
        for n in range(45)
    ]
    data_dir = write_dataset(
        tmp_path, page_fetches=fetches, roster=[{"row_id": 1, "website": "http://a/0"}]
    )
    depths = []
    assert (
        count_jobs(
            spark,
            lambda: depths.extend(
                collect_rows(web.crawl_depth(spark, data_dir), "depth")
            ),
        )
        < 100
    )
    assert depths == [(n,) for n in range(45)]


def test_pending_worklist_shuffles_once(spark, data_dir):
    with written_tables() as writes_by_thread:
        step_dfs = [
            roster.pending_worklist(spark, data_dir),
            *itertools.chain(*writes_by_thread.values()),
        ]
    assert sum(len(list(get_exchange_types(df))) for df in step_dfs) == 1


def test_long_selection_list_is_processed_in_batches(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(selections, "SELECTIONS_PER_SCAN", 4)
    query = explore.explore_metrics
    assert_same_rows(
        as_tuples(query(spark, odd_dir).toArrow()),
        compute_expected_rows(query, odd_dir),
    )


@pytest.mark.parametrize(
    "query", [web.host_health, web.approx_fetch_latency, web.approx_crawl_coverage]
)
def test_log_statistics_do_not_read_page_bodies(spark, data_dir, query):
    assert "html" not in plan_of(query(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [crawl.page_text, crawl.resolve_links, crawl.fetch_home_pages, web.broken_links],
)
def test_pages_are_parsed_once(spark, data_dir, query):
    assert plan_of(query(spark, data_dir)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [roster.dedup_keep_first, roster.dedup_keep_last, roster.merge_duplicate_rows],
)
def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, data_dir, query):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan and "Python" not in plan


def test_single_selection_is_pushed_down_to_scan(spark, data_dir):
    plan = plan_of(
        list_selected_rows(
            Dataset(spark, data_dir).master(), [Selection(fits=["Erro", "N/A"])]
        )
    )
    assert "PushedFilters: [In(fit" in plan and "Exchange" not in plan
