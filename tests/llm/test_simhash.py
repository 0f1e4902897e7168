"""Tests for SimHash fingerprints and the exactness of the vantage-point tree search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rosterloom.llm import vantage_tree
from rosterloom.llm.simhash import find_near_duplicate_groups, find_near_duplicate_pairs
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    substitute_words,
    table,
    create_dirty_table,
)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(vantage_tree, "MIN_SHARD_POINTS", 32)


def test_groups_match_brute_force_on_near_duplicates_and_dirty_input(
    spark, small_shards
):
    base_text = generate_text("base", 300)
    texts = [
        base_text,
        base_text.upper(),
        *(substitute_words(base_text, {n, 7 * n % 300}) for n in range(150)),
    ]
    texts += [
        *(generate_text(n, 4) for n in range(100)),
        generate_text("long", 30_000),
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = list(map(brute_force.fingerprint, texts))
    result = collect_in_doc_order(
        find_near_duplicate_groups(create_dirty_table(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [fingerprint % (1 << 64) for fingerprint, _ in result] == fingerprints
    assert [
        component for _, component in result
    ] == brute_force.label_connected_components(fingerprints, 2)


@pytest.mark.parametrize("max_distance", [1, 2, 4])
def test_finds_all_pairs_across_shard_and_leaf_boundaries(
    spark, small_shards, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(2700):
        fingerprints.append(
            rng.choice(fingerprints[280:])
            ^ 1 << rng.randrange(64)
            ^ 1 << rng.randrange(8)
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    columns = {
        "doc_id": range(len(fingerprints)),
        "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
    }
    pairs = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table(columns)), max_distance
    )
    assert sorted(map(tuple, pairs.collect())) == brute_force.close_pairs(
        fingerprints, max_distance
    )


def test_tree_partitions_single_dense_cluster():
    points = np.random.default_rng(0).permutation(1 << 16).astype(np.uint64)
    tree = vantage_tree._build_tree(points, 8192, max_distance=2)
    assert (
        max(len(members) for _, members in vantage_tree._iter_leaves(tree, points, 2))
        < len(points) / 4
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
