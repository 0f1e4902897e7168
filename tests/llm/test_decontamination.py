"""Tests that spaced-seed matching finds the same overlaps as comparing every pair of windows."""

from itertools import combinations

import pytest

from rosterloom.llm import decontamination
from rosterloom.llm.decontamination import SeedRules, find_overlaps, flag_contaminated
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    substitute_words,
    table,
    generate_overlapping_texts,
    create_dirty_table,
    words,
)


def items(spark, texts):
    return table(spark, texts).withColumnRenamed("doc_id", "item_id")


def collect_overlaps(docs, benchmark):
    return sorted(map(tuple, find_overlaps(docs, benchmark).collect()))


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{generate_text(n, n % 90)} {substitute_words(item, positions)} {generate_text(-n, n % 3)}"
        for n, positions in enumerate(substitutions)
    ]
    flags = collect_in_doc_order(
        flag_contaminated(table(spark, texts), items(spark, [item])), "contaminated"
    )
    assert flags == [(len(positions) == 2,) for positions in substitutions]


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    texts = generate_overlapping_texts(
        1, 40, ["a ", "B, ", "c\n", "-- ", "d ", "e. "], 90
    )
    docs = texts[::2]
    benchmark = [*texts[1::2], " ".join(words(texts[2])[:10]), "a b"]
    expected = sorted(brute_force.find_benchmark_overlaps(docs, benchmark))
    assert len(expected) > 20
    assert collect_overlaps(table(spark, docs), items(spark, benchmark)) == expected


def test_handles_dirty_documents_and_benchmark_items(spark):
    item = generate_text("item", 30)
    texts = [
        item.upper(),
        f"{generate_text(1, 100_000)} {item}",
        generate_text(2, 80),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = items(spark, [{"doc_id": None, "text": item}] * 2 + EDGE_CASE_TEXTS)
    result = collect_in_doc_order(
        flag_contaminated(create_dirty_table(spark, texts), benchmark),
        "n_items",
        "overlaps",
    )
    expected_overlaps = [
        {"start": start, "end": start + 30, "item_id": None, "substitutions": 0}
        for start in (0, 100_000)
    ]
    assert result == [(1, [overlap]) for overlap in expected_overlaps] + [(0, [])] * (
        len(texts) - 2
    )


def test_empty_input_returns_no_overlaps(spark):
    assert (
        collect_overlaps(table(spark, []), items(spark, [generate_text(1, 20)])) == []
    )
    assert (
        collect_overlaps(table(spark, [generate_text(1, 20)]), items(spark, [])) == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedRules(max_substitutions=3)
