"""Tests comparing the column-wise BWT index with sorted suffixes, and byte deduplication with brute-force counting."""

from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rosterloom.llm import collection_bwt
from rosterloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    table,
    generate_overlapping_texts,
    create_dirty_table,
)


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0é", min_size=1, max_size=8).map(str.encode), min_size=1, max_size=6
    )
)
@example(
    [text.encode() for text in generate_overlapping_texts(1, 20, "abé", 30) if text]
)
def test_multi_pass_bwt_and_lcp_match_sorted_suffixes(strings):
    string_ids = list(range(len(strings)))
    end_markers = bytes(len(strings))
    state = pa.record_batch(
        {
            "ids": [string_ids],
            "rows": [string_ids],
            "bwt": [end_markers],
            "lcp": [2 * end_markers],
        }
    )
    for pass_start in reversed(range(0, max(map(len, strings)), 5)):
        columns = state.to_pydict() | {
            "texts": [[text[: pass_start + 5] for text in strings]]
        }
        (state,) = collection_bwt._run_bwt_pass(pass_start, [pa.record_batch(columns)])
    bwt, lcp = collection_bwt._load_bwt_and_lcp(state)
    suffixes = sorted(
        (text[offset:], string_id, offset)
        for string_id, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    assert bwt.tolist() == [
        strings[string_id][offset - 1] + 1 if offset else 0
        for _, string_id, offset in suffixes
    ]
    assert lcp[1:].tolist() == [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize(
    "width, collection_pieces", [(1, 512), (12, 512), (12, 3), (31, 1)]
)
def test_overlapping_repeats_match_brute_force_with_and_without_anchor_skew(
    spark, width, collection_pieces
):
    texts = generate_overlapping_texts(width, 40, "abé", 120)
    result = remove_repeated_bytes(table(spark, texts), width, collection_pieces)
    expected = list(brute_force.without_repeated_bytes(texts, width))
    assert collect_in_doc_order(result, "n_bytes", "spans", "kept") == expected


def test_default_width_matches_brute_force_on_dirty_input(spark):
    passage = generate_text("passage", 80).replace("é", "e")
    long_text = generate_text("long", 60_000)
    texts = [
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        passage[201:400] + "5",
        passage[201:400] + "6",
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 500,
        long_text + long_text[1000:1300],
        long_text[5000:5150],
        long_text[5150:5300],
    ]
    texts += [generate_text("copy", 100)] * 3 + EDGE_CASE_TEXTS
    result = collect_in_doc_order(
        remove_repeated_bytes(create_dirty_table(spark, texts)),
        "n_bytes",
        "spans",
        "kept",
    )
    assert result == list(brute_force.without_repeated_bytes(texts, 200))
    assert [len(remaining) for *_, remaining in result[:7]] == [
        2,
        2,
        200,
        200,
        200,
        0,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(table(spark, [])).collect() == []
