"""Count subword tokens with a linear-time longest-match automaton.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). On a mismatch in the
vocabulary trie, a failure link points to where greedy matching would resume, and a precomputed count
gives the number of pieces it would have emitted. Each character is read once and no piece is built.
"""

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rosterloom.llm.arrays import (
    BLOCK_BYTES,
    segment_sums,
    split_words,
    iter_text_blocks,
)
from rosterloom.llm.corpus import select_texts

# Prefix of word-initial pieces. It never occurs inside a word.
WORD_START = " "
# Byte fallback pieces. A vocabulary with all of them can encode any character as UTF-8 bytes.
BYTE_PIECES = frozenset(f"<0x{byte:02X}>" for byte in range(256))
_ROOT, _NO_LINK = 0, -1
# CJK ideographs, each of which a WordPiece tokenizer treats as a separate word.
_IDEOGRAPH = re.compile(
    "([\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0002fa1f])"
)

# Three lists indexed by trie node (children by character, failure link, number of pieces popped on
# that link), followed by whether the vocabulary supports byte fallback.
Automaton = tuple[list[dict[str, int]], list[int], list[int], bool]


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each document.

    Words are split on ASCII whitespace and not normalised. Each is tokenized by greedy longest match
    against ``pieces``, where word-initial pieces start with ``WORD_START``. Word length is unlimited.

    If ``pieces`` includes ``BYTE_PIECES``, an unmatched character counts as one token per UTF-8 byte,
    matching resumes after it, and no token is unknown. Otherwise WordPiece rules apply: each CJK
    ideograph is split off first, and a part that cannot be tokenized counts as one unknown token.

    Null and empty texts have no tokens, and duplicates are counted separately. See ``corpus.py`` for
    handling of missing or duplicate IDs, extra columns and empty tables. The automaton's size depends
    only on the vocabulary, and no text is shuffled.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))
    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return select_texts(docs).mapInArrow(
        partial(_count_block_tokens, automaton), schema
    )


def read_pieces(path: str) -> list[str]:
    """Load the pieces from a SentencePiece ``.model``, a WordPiece tokenizer ``.json`` or a ``vocab.txt``."""
    file = Path(path)
    if file.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_file=str(file))
        special_token_checks = (model.is_control, model.is_unknown)
        regular_ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_token_checks)
        )
        return [
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", WORD_START)
            for i in regular_ids
        ]
    content = file.read_text(encoding="utf-8")
    entries, prefix = content.split(), "##"
    if file.suffix == ".json":
        model = json.loads(content)["model"]
        if model.get("type") != "WordPiece":
            raise ValueError(f"{path} does not hold a WordPiece model.")
        entries, prefix = model["vocab"], model["continuing_subword_prefix"]
    return [
        entry[len(prefix) :] if entry.startswith(prefix) else WORD_START + entry
        for entry in entries
    ]


def build_automaton(pieces: Iterable[str]) -> Automaton:
    """Build the vocabulary trie and compute its failure links and pop counts breadth-first."""
    pieces = set(pieces)
    has_byte_fallback = BYTE_PIECES <= pieces
    children, terminal_nodes = _build_trie(
        pieces - BYTE_PIECES if has_byte_fallback else pieces
    )
    failure_links = [_NO_LINK] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _ROOT, 1
                continue
            fallback = failure_links[parent]
            count = pop_counts[parent]
            while fallback != _NO_LINK and character not in children[fallback]:
                fallback, count = failure_links[fallback], count + pop_counts[fallback]
            if fallback != _NO_LINK:
                failure_links[node], pop_counts[node] = (
                    children[fallback][character],
                    count,
                )
            elif has_byte_fallback:
                failure_links[node], pop_counts[node] = _ROOT, count + len(
                    character.encode()
                )
    return children, failure_links, pop_counts, has_byte_fallback


def count_pieces(automaton: Automaton, word: str) -> int:
    """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
    children, failure_links, pop_counts, has_byte_fallback = automaton
    node, count = _ROOT, 0
    for character in WORD_START + word:
        while (child := children[node].get(character)) is None:
            if node == _ROOT and has_byte_fallback:
                child = _ROOT
                count = count + len(character.encode())
                break
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NO_LINK:
                return 0
        node = child
    while node > _ROOT:
        node, count = failure_links[node], count + pop_counts[node]
    return count if node == _ROOT else 0


def _build_trie(pieces: Iterable[str]) -> tuple[list[dict[str, int]], set[int]]:
    """Return each node's children and the set of terminal nodes, where a piece ends."""
    children, terminal_nodes = [{}], set()
    for piece in pieces:
        node = _ROOT
        for character in piece:
            node = children[node].setdefault(character, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)
    return children, terminal_nodes


def _count_tokens_per_word(
    automaton: Automaton, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and unknown token counts for each word."""
    *_, has_byte_fallback = automaton
    count_word_pieces = partial(count_pieces, automaton)
    word_strings = words.to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(map(count_word_pieces, word_strings), np.int32)
    unknown_counts = (piece_counts == 0).astype(np.int32)
    if not has_byte_fallback:
        for i in np.flatnonzero(
            np.asarray(pc.match_substring_regex(words, _IDEOGRAPH.pattern))
        ):
            part_counts = [
                count_word_pieces(part)
                for part in _IDEOGRAPH.split(word_strings[i])
                if part
            ]
            piece_counts[i], unknown_counts[i] = sum(part_counts), part_counts.count(0)
    return piece_counts + unknown_counts, unknown_counts


def _count_block_tokens(
    automaton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each distinct word is tokenized once per block, so larger blocks reduce repeated work.
    for block in iter_text_blocks(batches, 8 * BLOCK_BYTES):
        words = split_words(block["text"])
        token_counts, unknown_counts = _count_tokens_per_word(
            automaton.value, words.vocabulary
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_tokens": segment_sums(token_counts[words.codes], words.bounds),
                "n_unknown": segment_sums(unknown_counts[words.codes], words.bounds),
            }
        )
