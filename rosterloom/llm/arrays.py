"""Executor-side helpers for processing bounded-size text blocks as flat arrays of bytes, words or hashes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of concatenated texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary)[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, stable across tasks, by mixing and summing its 8-byte chunks."""
    data, bounds = flatten_bytes(words)
    chunk_bounds = lengths_to_bounds((np.diff(bounds) + 7) // 8)
    word_indices, chunk_indices = locate_in_segments(chunk_bounds)
    starts = bounds[word_indices] + 8 * chunk_indices
    remaining_bytes = (bounds[word_indices + 1] - starts).view(np.uint64)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    chunks = uint64_windows[starts] & ~np.uint64(0) >> 64 - 8 * np.minimum(
        remaining_bytes, 8
    )
    for salt in (
        _HASH_MULTIPLIER,
        remaining_bytes,
        chunk_indices.view(np.uint64),
        remaining_bytes,
    ):
        chunks = chain_hashes(chunks, salt)
    return segment_sums(chunks.view(np.int64), chunk_bounds).view(np.uint64)


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into single-row batches, for tables with large rows."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks with about ``block_bytes`` bytes of ``text``, without splitting any text."""
    for batch in batches:
        byte_offsets = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        block_starts = np.flatnonzero(flag_run_starts(byte_offsets // block_bytes))
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_bounds(is_word)[token_lists.offsets.to_numpy()],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. The input must not contain nulls."""
    bounds = lengths_to_bounds(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def locate_in_segments(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return segment_ids, np.arange(bounds[-1]) - bounds[segment_ids]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions below ``length`` that are covered by any of the half-open spans."""
    coverage_deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(coverage_deltas[:length]) > 0


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent hashes."""
    mixed = left * _HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = chain_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log(width)) array operations, hashing by default."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def enumerate_segment_windows(
    bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, relative start and absolute start of every window that fits in one segment."""
    segment_ids, positions = locate_in_segments(
        lengths_to_bounds(np.maximum(np.diff(bounds) - width + 1, 0))
    )
    return segment_ids, positions, bounds[segment_ids] + positions
