"""Tests that the automaton's token counts match a greedy WordPiece tokenizer."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterloom.llm.queries import VOCABULARY_FILE
from rosterloom.llm.token_counts import (
    BYTE_PIECES,
    build_automaton,
    count_pieces,
    count_tokens,
    read_pieces,
)
from tests.llm.brute_force import count_word_pieces, build_word_piece_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    table,
    create_dirty_table,
)

WORD_PIECES = [" a", " one", " abcdx", "a", "b", "c", "cdy", "dz", " 😀", "\0"]


@given(
    st.sets(st.from_regex(" ?[abé]{1,4}", fullmatch=True), max_size=40),
    st.text("abé", min_size=1),
)
def test_automaton_count_matches_greedy_tokenizer(pieces, word):
    _, n_tokens, n_unknown = count_word_pieces(build_word_piece_model(pieces), word)
    assert count_pieces(build_automaton(pieces), word) == n_tokens - n_unknown


@given(
    st.sets(st.from_regex(" ?[abé]{1,4}", fullmatch=True), max_size=40),
    st.text("abé研", min_size=1),
)
def test_unmatched_character_falls_back_to_bytes_and_matching_resumes(pieces, word):
    remaining, expected = f" {word}", 0
    while remaining:
        match_len = max(
            (len(piece) for piece in pieces if remaining.startswith(piece)), default=0
        )
        remaining, expected = remaining[match_len or 1 :], expected + (
            1 if match_len else len(remaining[0].encode())
        )
    assert count_pieces(build_automaton(pieces | BYTE_PIECES), word) == expected


def test_rare_character_in_long_unspaced_text_adds_one_token_per_byte(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    # The text is synthetic.
    half_text = "中文" * 400
    docs_df = table(spark, [half_text + half_text, f"{half_text}\U00020000{half_text}"])
    assert collect_in_doc_order(
        count_tokens(docs_df, pieces), "n_tokens", "n_unknown"
    ) == [(1601, 0), (1605, 0)]


def test_unknown_ideograph_does_not_affect_adjacent_tokens_without_byte_fallback(spark):
    result_df = count_tokens(
        table(spark, ["中文研中one究 one"]), [" 中", " 文", " one"]
    )
    assert collect_in_doc_order(result_df, "n_words", "n_tokens", "n_unknown") == [
        (2, 7, 2)
    ]


def test_count_tokens_handles_edge_cases_and_very_long_words(spark):
    texts = ["abcdz abcd abcdx", "ab" * 600, "abc " * 300_000, *EDGE_CASE_TEXTS]
    result = collect_in_doc_order(
        count_tokens(create_dirty_table(spark, texts), WORD_PIECES),
        "n_words",
        "n_tokens",
        "n_unknown",
    )
    assert result == [
        count_word_pieces(build_word_piece_model(WORD_PIECES), text) for text in texts
    ]
    assert result[:2] == [(3, 6, 1), (1, 1200, 0)]
    assert count_tokens(table(spark, []), WORD_PIECES).collect() == []


def test_read_pieces_supports_both_word_piece_file_formats(tmp_path):
    model = build_word_piece_model(WORD_PIECES)
    Tokenizer(model).save(str(tmp_path / "tokenizer.json"))
    for path in [*model.save(str(tmp_path)), tmp_path / "tokenizer.json"]:
        assert set(read_pieces(path)) == {*WORD_PIECES, " [UNK]"}
    (tmp_path / "other.json").write_text('{"model": {"type": "BPE"}}')
    with pytest.raises(ValueError, match="WordPiece"):
        read_pieces(tmp_path / "other.json")
