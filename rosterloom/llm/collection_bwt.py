"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array for string collections.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets" (2012). Strings are processed column by column, from right to left.
Each round inserts one more symbol per string, and therefore one more suffix, into the BWT and the
longest common prefix (LCP) array. Suffixes are never compared or sorted. The strings are
left-aligned, so short ones enter in later rounds and the arrays stay small for longer.

Each collection is one DataFrame row. A pass reads the partial BWTs sequentially from files in the
shared scratch directory, advances each by several rounds and writes them sequentially to new files,
together with the columns that have not been inserted yet.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import iter_single_row_batches, flatten_bytes
from rosterloom.llm.steps import materialize_to_scratch

ROUNDS_PER_PASS = 128
# Symbols are encoded as byte + 1, which fits because UTF-8 never uses byte 255. Zero is the string terminator.
_END_SYMBOL = 0
_LCP_DTYPE = np.uint16
MAX_STRING_BYTES = int(np.iinfo(_LCP_DTYPE).max)


def find_repeated_substrings(strings: DataFrame, length: int) -> DataFrame:
    """Return ``id``, ``start`` and ``end`` for each run of ``length``-byte substrings repeated in a collection.

    ``strings`` has the columns ``collection``, ``id`` and ``text`` (a byte slice of UTF-8 text). The
    caller is responsible for keeping the strings short and the collections small.
    """
    max_length = strings.agg(F.max(F.length("text"))).first()[0] or 0
    if max_length > MAX_STRING_BYTES:
        raise ValueError(
            f"Common prefixes are counted only up to {MAX_STRING_BYTES} bytes."
        )
    collections_df = strings.groupBy("collection").agg(
        F.collect_list(F.struct("id", "text")).alias("members")
    )
    state = collections_df.select(
        F.col("members.id").alias("ids"),
        F.col("members.text").alias("texts"),
        F.sequence(F.lit(0).cast("long"), F.size("members") - 1).alias("rows"),
        F.rpad(F.lit(b""), F.size("members"), b"\0").alias("bwt"),
        F.rpad(
            F.lit(b""), F.size("members") * np.dtype(_LCP_DTYPE).itemsize, b"\0"
        ).alias("lcp"),
    )
    for first in reversed(range(0, max_length, ROUNDS_PER_PASS)):
        next_state = state.mapInArrow(
            partial(_run_bwt_pass, first), state.schema.toNullable()
        )
        state = materialize_to_scratch(
            next_state.withColumn(
                "texts", F.expr(f"transform(texts, text -> left(text, {first}))")
            )
        )
    extract_repeats = partial(_extract_repeats, length)
    return state.select("ids", "bwt", "lcp").mapInArrow(
        extract_repeats, "id long, start long, end long"
    )


def _run_bwt_pass(
    first: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Insert the columns of each collection's ``texts`` into its BWT, from the last down to column ``first``.

    ``rows`` holds the rank of each string's longest suffix so far among the sorted suffixes. The BWT
    has the terminator at that position until the string's next symbol replaces it.
    """
    for state in iter_single_row_batches(batches):
        data, bounds = flatten_bytes(state["texts"].flatten())
        rows = state["rows"].flatten().to_numpy().copy()
        string_lengths = np.diff(bounds)
        bwt, lcp = _load_bwt_and_lcp(state)
        entry_dtype = np.min_scalar_type((len(bwt) + len(data)) << 8)
        symbol_rows = np.argsort(bwt, kind="stable")[len(rows) :]
        entries = _pack_entries(bwt[symbol_rows], symbol_rows, entry_dtype)
        for column in reversed(range(first, string_lengths.max())):
            active_strings = np.flatnonzero(string_lengths > column)
            new_entries = _pack_entries(
                data[bounds[active_strings] + column] + 1,
                rows[active_strings],
                entry_dtype,
            )
            order = np.argsort(new_entries)
            entries, lcp, rows[active_strings[order]] = _insert_column(
                entries, lcp, new_entries[order]
            )
        symbols, symbol_rows = _unpack_entries(entries)
        bwt = np.full(len(lcp), _END_SYMBOL, np.uint8)
        bwt[symbol_rows] = symbols
        columns = {"rows": [rows], "bwt": [bwt.tobytes()], "lcp": [lcp.tobytes()]}
        yield pa.record_batch({"ids": state["ids"], "texts": state["texts"], **columns})


def _pack_entries(
    symbols: np.ndarray, rows: np.ndarray, entry_dtype: np.dtype
) -> np.ndarray:
    """Pack (symbol, row) pairs into integers, with the symbol in the high byte so that sorting gives BWT ranks."""
    return symbols.astype(entry_dtype) << 8 * (entry_dtype.itemsize - 1) | rows.astype(
        entry_dtype
    )


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_bits = 8 * (entries.itemsize - 1)
    return entries >> row_bits, (entries & (1 << row_bits) - 1).astype(np.intp)


def _insert_column(
    entries: np.ndarray, lcp: np.ndarray, new_entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge in the sorted ``new_entries`` and return the updated entries, LCP array and new suffixes' rows.

    Skipping the empty suffixes, the k-th entry holds the first symbol of the k-th suffix. If the previous
    entry has the same symbol, their LCP is one plus the minimum LCP over the rows between the two entries.
    """
    num_empty_suffixes = len(lcp) - len(entries)
    insertion_points = np.searchsorted(entries, new_entries)
    ranks = insertion_points + np.arange(len(new_entries))
    is_existing = np.ones(len(lcp) + len(new_entries), bool)
    is_existing[num_empty_suffixes + ranks] = False
    merged = np.empty(len(is_existing) - num_empty_suffixes, entries.dtype)
    new_lcp = np.zeros(len(is_existing), lcp.dtype)
    merged[is_existing[num_empty_suffixes:]], merged[ranks], new_lcp[is_existing] = (
        entries,
        new_entries,
        lcp,
    )

    affected = np.concatenate([ranks[ranks > 0], ranks[ranks + 1 < len(merged)] + 1])
    (prev_symbols, prev_rows), (symbols, rows) = _unpack_entries(
        merged[affected - 1]
    ), _unpack_entries(merged[affected])
    matches = np.flatnonzero(prev_symbols == symbols)
    new_lcp[num_empty_suffixes + affected[matches]] = 1 + _range_minima(
        lcp, prev_rows[matches] + 1, rows[matches]
    )

    run_lengths = np.diff(
        np.concatenate([[0], num_empty_suffixes + insertion_points, [len(lcp)]])
    )
    row_shifts = np.repeat(np.arange(len(run_lengths), dtype=merged.dtype), run_lengths)
    merged += row_shifts.take(_unpack_entries(merged)[1])
    return merged, new_lcp, num_empty_suffixes + ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each inclusive range ``[start, end]``."""
    minima = values[ends]
    # Sort the ranges in descending order so that reduceat does not also scan the gaps between them.
    wide_ranges = np.flatnonzero(starts < ends)
    wide_ranges = wide_ranges[np.argsort(-starts[wide_ranges])]
    half_open_minima = np.minimum.reduceat(
        values, np.column_stack([starts[wide_ranges], ends[wide_ranges]]).ravel()
    )[::2]
    minima[wide_ranges] = np.minimum(minima[wide_ranges], half_open_minima)
    return minima


def _extract_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Traverse each string backwards via the LF mapping and yield the spans with an LCP of at least ``length``."""
    for state in iter_single_row_batches(batches):
        ids, (bwt, lcp) = state["ids"].flatten(), _load_bwt_and_lcp(state)
        is_repeat = (lcp >= length) | np.append(lcp[1:] >= length, False)
        lf_mapping = np.empty(len(bwt), np.intp)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        rows = np.arange(len(ids))
        string_lengths = np.zeros(len(ids), np.int64)
        repeat_flags = []
        while (is_active := bwt[rows] != _END_SYMBOL).any():
            rows = np.where(is_active, lf_mapping[rows], rows)
            string_lengths += is_active
            repeat_flags.append(is_repeat[rows] & is_active)
        string_indices, run_edges = np.nonzero(
            np.diff(np.column_stack(repeat_flags), prepend=False, append=False)
        )
        run_ends, run_starts = (
            (string_lengths[string_indices] - run_edges).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {
                "id": ids.take(string_indices[::2]),
                "start": run_starts,
                "end": run_ends + length - 1,
            }
        )


def _load_bwt_and_lcp(state: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    bwt, lcp = (state[name][0].as_py() for name in ("bwt", "lcp"))
    return np.frombuffer(bwt, np.uint8), np.frombuffer(lcp, _LCP_DTYPE)
