"""Tests for source mixing: per-source targets, permutations, and planned versus output word counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterloom.llm import mixing
from rosterloom.llm.mixing import MixRules, cycling_weights, mix_sources, permute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    create_dirty_table,
    words,
)

MIX_RULES = MixRules(block_words=16, shard_blocks=40)


def make_numbered_documents(doc_specs):
    """Build documents from (source, size) pairs, formatting each word as ``doc_id:position``."""
    return [
        {
            "source": source,
            "text": " ".join(f"{doc_id}:{position}" for position in range(size)),
        }
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(1 << 63), (1 << 63) - 1))
def test_indexes_are_permuted_within_their_range(size, key):
    indexes = list(range(size + 1))
    permuted = permute(
        np.array(indexes), np.full(size + 1, size), np.full(size + 1, key)
    ).tolist()
    assert sorted(permuted) == indexes and permuted[-1] == size
    assert size < 50 or permuted != indexes


@pytest.mark.parametrize("stretch", [3, mixing.SHARDS_PER_STRETCH])
def test_blocks_meet_source_targets_with_excess_redistributed(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(mixing, "SHARDS_PER_STRETCH", stretch)
    rows = make_numbered_documents(
        [("Z", 100)] + [("a", 45)] * 100 + [("é", 1000), (None, 2399), (None, 1)]
    )
    mix = mix_sources(table(spark, rows), cycling_weights(3, 1, 2), MIX_RULES)
    usage = collect_by_id(mix.usage())
    blocks = mix.blocks().collect()

    targets = {"Z": 200, "a": 5000, "é": 2000, None: 4800}
    assert {row["source"]: row["target"] for row in usage.values()} == pytest.approx(
        targets
    )
    assert (
        Counter(block.source for block in blocks for _ in words(block.text)) == targets
    )
    word_counts = Counter(word for block in blocks for word in words(block.text))
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == {doc_id: row["taken"] for doc_id, row in usage.items()}
    for block in blocks:
        assert block.n_words == len(words(block.text))
        assert block.doc_ids == list(
            dict.fromkeys(int(word.split(":")[0]) for word in words(block.text))
        )
    assert sum(block.n_words < MIX_RULES.block_words for block in blocks) <= 2 * len(
        targets
    )
    shard_sizes = Counter(block.shard for block in blocks)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    block_positions = sorted((block.shard, block.position) for block in blocks)
    assert block_positions == [
        (shard, position)
        for shard in sorted(shard_sizes)
        for position in range(shard_sizes[shard])
    ]
    assert (
        len(
            {
                sum(b.source == "a" for b in blocks if b.shard == shard)
                for shard in shard_sizes
            }
        )
        > 2
    )


def test_usage_is_deterministic_on_dirty_input_and_skips_null_weight_sources(spark):
    rows = (
        make_numbered_documents([("a", 50_000), ("a", 7), ("b", 300), ("c", 0)])
        + EDGE_CASE_TEXTS
    )
    weight = F.when(F.col("source") != "b", 1)
    usage = collect_by_id(mix_sources(table(spark, rows), weight, MIX_RULES).usage())
    assert usage == collect_by_id(
        mix_sources(
            create_dirty_table(spark, rows).repartition(5), weight, MIX_RULES
        ).usage()
    )
    assert [usage[doc_id]["size"] for doc_id in range(4, len(rows))] == [
        len(words(t)) for t in EDGE_CASE_TEXTS
    ]
    assert all(row["taken"] <= 2 * row["size"] for row in usage.values())
    assert usage[2]["taken"] == usage[2]["target"] == 0


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_no_blocks(spark, texts):
    mix = mix_sources(table(spark, texts), cycling_weights(1))
    assert [row.taken for row in mix.usage().collect()] == [0] * len(texts)
    assert mix.blocks().collect() == []
