"""Chunk texts by minimizers (Roberts et al., 2004) so that identical windows share a grouping key.

A window's anchor (its minimizer) is the smallest hash among its shorter substrings, so identical
windows have the same anchor. A chunk is a run of consecutive windows with one anchor. This gives one
narrow row per chunk instead of one per window, and misses no duplicates: a chunk whose anchor occurs
only once contains no repeated window.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterloom.llm.arrays import (
    BLOCK_BYTES,
    chain_hashes,
    flag_run_starts,
    rolling_reduce,
    iter_text_blocks,
)

# Maps texts to their concatenated symbol hashes and the boundary offsets between the texts.
SymbolHasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Chunks that match on both of these independent 64-bit hashes are treated as duplicates.
CHUNK_KEY = ("anchor", "digest")


def chunk_texts(
    texts: DataFrame,
    symbols: SymbolHasher,
    window: int,
    anchor_length: int,
    with_neighbours: bool = False,
) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``start``, the number of ``windows``, ``anchor`` and ``digest``.

    The digest covers the chunk's symbols and, if ``with_neighbours``, the symbol on either side. The
    windows within a chunk are all distinct, and a chunk is shorter than two windows.
    """
    chunk_batches = partial(
        _chunk_blocks, symbols, window, anchor_length, with_neighbours
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, start int, windows int, anchor long, digest long"
    )


def get_adjacent_symbols(
    hashes: np.ndarray,
    bounds: np.ndarray,
    text_indexes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols immediately before and after each span, or 0 at a text boundary."""
    before = np.where(starts > bounds[text_indexes], hashes[starts - 1], 0)
    return before, np.where(
        ends < bounds[text_indexes + 1], hashes.take(ends, mode="clip"), 0
    )


def _chunk_blocks(
    symbols: SymbolHasher,
    window: int,
    anchor_length: int,
    with_neighbours: bool,
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES // 4):
        hashes, bounds = symbols(block["text"])
        if len(hashes) < window:
            continue
        substring_hashes = rolling_reduce(hashes, anchor_length)
        anchors = rolling_reduce(
            substring_hashes, window - anchor_length + 1, np.minimum
        )
        # Also start a new chunk where a second occurrence of the same anchor enters the window.
        is_chunk_start = flag_run_starts(anchors) | (
            substring_hashes[window - anchor_length :] == anchors
        )
        starts = np.union1d(
            np.flatnonzero(is_chunk_start), bounds[bounds < len(anchors)]
        )
        text_indexes = np.searchsorted(bounds, starts, side="right") - 1
        window_counts = (
            np.minimum(
                np.append(starts[1:], len(anchors)),
                bounds[text_indexes + 1] - window + 1,
            )
            - starts
        )
        starts, text_indexes, window_counts = (
            column[window_counts > 0]
            for column in (starts, text_indexes, window_counts)
        )

        ends = starts + window_counts + window - 1
        offsets = range(0, 2 * window - anchor_length, anchor_length)
        digest_inputs = [
            substring_hashes[np.minimum(starts + offset, ends - anchor_length)]
            for offset in offsets
        ]
        if with_neighbours:
            digest_inputs += get_adjacent_symbols(
                hashes, bounds, text_indexes, starts, ends
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(text_indexes),
                "start": (starts - bounds[text_indexes]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": reduce(
                    chain_hashes, digest_inputs, window_counts.view(np.uint64)
                ).view(np.int64),
            }
        )
