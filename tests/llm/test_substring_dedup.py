"""Tests that passage deduplication over compacted paths matches a brute-force scan of every window."""

import pytest
from pyspark.sql import functions as F

from rosterloom.llm import substring_dedup
from rosterloom.llm.substring_dedup import remove_repeated_passages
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


@pytest.mark.parametrize(
    "width, alphabet", [(1, "abcdefgh"), (6, "ab"), (9, "abc"), (20, "aaaaab")]
)
def test_matches_brute_force_on_graphs_with_branches_and_cycles(spark, width, alphabet):
    texts = generate_overlapping_texts(
        width, 40, [f"{letter} " for letter in alphabet], 90
    )
    deduplicated_df = remove_repeated_passages(table(spark, texts), width)
    result = collect_in_doc_order(
        deduplicated_df, "n_words", "n_removed", "text", "spans"
    )
    assert [row[:3] for row in result] == list(
        brute_force.without_earlier_passages(texts, width)
    )
    for doc_id, (*_, spans) in enumerate(result):
        for start, end, source_doc, source_start in map(dict.values, spans):
            source_words = words(texts[source_doc])[
                source_start : source_start + end - start
            ]
            assert (
                source_doc < doc_id and words(texts[doc_id])[start:end] == source_words
            )


def test_default_width_matches_brute_force_on_dirty_input(spark):
    long_text = generate_text("long", 60_000)
    texts = [
        long_text,
        long_text.replace(" ", "\n "),
        substitute_words(long_text, {10, 500, 540}),
        generate_text("long", 49),
    ]
    texts += [
        generate_text("long", 50),
        generate_text("long", 50).upper(),
        f"{generate_text(1, 60)} {generate_text(1, 60)}",
        *EDGE_CASE_TEXTS,
    ]
    result = collect_in_doc_order(
        remove_repeated_passages(create_dirty_table(spark, texts)),
        "n_words",
        "n_removed",
        "text",
    )
    assert result == list(brute_force.without_earlier_passages(texts, 50))
    assert [n_removed for _, n_removed, _ in result[:7]] == [
        0,
        60_000,
        60_000 - 11 - 41,
        0,
        50,
        0,
        0,
    ]


def test_keeps_span_that_differs_from_its_source(spark, monkeypatch):
    spans = spark.range(1, 3).select(
        F.col("id").alias("doc_id"),
        *(
            F.lit(0).cast("long").alias(name)
            for name in ("source_doc", "shift", "start")
        ),
        F.lit(3).cast("long").alias("end"),
    )
    monkeypatch.setattr(substring_dedup, "_path_spans", lambda *_: spans)
    result = remove_repeated_passages(table(spark, ["a b c", "a b c", "a b d"]), 3)
    assert collect_in_doc_order(result, "text") == [("a b c",), ("",), ("a b d",)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
