"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A seed is the hash of the words selected by a fixed mask, which skips certain positions. The masks are
validated to be lossless: wherever the allowed substitutions fall in a window, at least one seed avoids
them all. Benchmark and corpus seeds are joined, and each hit is verified by comparing the words around it.

Both sides are split into small overlapping tiles, so row size does not grow with text length. A Bloom
filter of bounded size prunes corpus seeds that cannot match before the join.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_bounds,
    chain_hashes,
    locate_in_segments,
    split_words,
    iter_text_blocks,
)
from rosterloom.llm.corpus import evaluate_once, select_texts, sanitized_text
from rosterloom.llm.steps import materialize_to_scratch, stored_step
from rosterloom.primitives.keyed import lookup_join

# Maximum number of 64-bit Bloom filter cells (32 MiB). A larger benchmark only raises the false positive rate.
MAX_FILTER_CELLS = 1 << 22
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)
_WINDOWS_PER_TILE = 64
_TILE_SCHEMA = (
    "id long, start long, words array<long>, seeds array<struct<seed: long, at: int>>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char != "-"]


@dataclass(frozen=True)
class SeedRules:
    """Matching rules. An overlap is ``window`` consecutive words of which at most ``max_substitutions`` differ.

    A benchmark item shorter than the window must match exactly and in full. Items with fewer than
    ``min_item_words`` words are skipped, as such phrases are too common to indicate leakage. In a
    mask, ``-`` marks an ignored position.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} were substituted."
                )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("No mask fits an item of min_item_words words.")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: SeedRules = SeedRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlaps`` (see ``find_overlaps``) per document."""
    overlap = F.struct("start", "end", "item_id", "substitutions")
    overlaps_by_doc = find_overlaps(docs, benchmark, rules).groupBy("doc_id")
    overlaps_by_doc = overlaps_by_doc.agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )
    overlaps = F.coalesce("overlaps", F.array())
    return (
        select_texts(docs)
        .join(overlaps_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            (F.size(overlaps) > 0).alias("contaminated"),
            F.size(F.array_distinct(overlaps["item_id"])).cast("long").alias("n_items"),
            overlaps.alias("overlaps"),
        )
    )


@stored_step
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: SeedRules = SeedRules()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps an ``(item_id, text)`` row of ``benchmark``.

    Each row has ``doc_id``, ``item_id``, the range of document words covered by the matching windows
    (``start`` inclusive, ``end`` exclusive), the window count ``n_windows`` and the minimum number of
    ``substitutions`` in any window. Words are lowercased and compared on their letters and digits only.
    Words with neither are not counted.

    Null and empty texts on either side never match. Duplicate benchmark rows count once, and a null
    ``item_id`` is reported as null. See ``corpus.py`` for the handling of long texts, null and duplicate
    document ids, extra columns and empty input.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("id"), sanitized_text().alias("text")
    )
    items = items.mapInArrow(partial(_build_candidate_tiles, rules, None), _TILE_SCHEMA)
    items = materialize_to_scratch(
        items.withColumn("tile", F.xxhash64("id", "start", "words")).dropDuplicates(
            ["tile"]
        )
    )
    item_seeds = items.select("tile", F.inline("seeds")).withColumnRenamed(
        "at", "item_at"
    )

    build_tiles = partial(
        _build_candidate_tiles, rules, _build_bloom_filter(item_seeds)
    )
    doc_tiles = materialize_to_scratch(
        select_texts(docs)
        .withColumnRenamed("doc_id", "id")
        .mapInArrow(build_tiles, _TILE_SCHEMA)
    )
    hits = lookup_join(
        doc_tiles.select("id", "start", F.inline("seeds")), item_seeds, "seed", "inner"
    )
    alignments = hits.select(
        "id", "start", "tile", (F.col("at") - F.col("item_at")).alias("shift")
    )

    item_tiles = items.select("tile", F.struct("id", "start", "words").alias("item"))
    candidate_pairs = lookup_join(
        alignments.distinct(), item_tiles, "tile", "inner"
    ).join(doc_tiles, ["id", "start"])
    return _verify_overlaps(candidate_pairs, rules)


def _verify_overlaps(candidate_pairs: DataFrame, rules: SeedRules) -> DataFrame:
    """Verify each pair of aligned tiles by comparing their words in every window contained in both."""
    shift = F.col("shift")
    width = F.col("width")
    item_words = F.col("item.words")
    mismatches = F.transform(
        "words", lambda word, pos: (word != F.get(item_words, pos - shift)).cast("int")
    )
    aligned = candidate_pairs.select(
        "*",
        F.least(F.size(item_words), F.lit(rules.window)).alias("width"),
        evaluate_once(mismatches).alias("differs"),
    )

    def count_substitutions(pos: Column) -> Column:
        """Count mismatches in the window starting at ``pos``, or return null if it extends past either tile."""
        total = F.aggregate(
            F.slice("differs", pos + 1, width), F.lit(0), lambda acc, x: acc + x
        )
        return F.when(pos + width <= F.size("differs"), total)

    substitution_counts = F.transform(
        "differs", lambda _, pos: count_substitutions(pos)
    )
    windows = aligned.select(
        "*", F.posexplode(substitution_counts).alias("at", "substitutions")
    )
    max_allowed = F.when(width == rules.window, rules.max_substitutions).otherwise(0)
    window_start = F.col("start") + F.col("at")
    diagonal = F.col("start") + shift - F.col("item.start")
    return (
        windows.filter(F.col("substitutions") <= max_allowed)
        .groupBy(
            F.col("id").alias("doc_id"),
            F.col("item.id").alias("item_id"),
            diagonal.alias("diagonal"),
        )
        .agg(
            F.min(window_start).alias("start"),
            F.max(window_start + width).alias("end"),
            F.count("*").alias("n_windows"),
            F.min("substitutions").alias("substitutions"),
        )
        .drop("diagonal")
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter in which each seed sets a few bits of a single cell."""
    num_cells = min(1 << (4 * seeds.count()).bit_length(), MAX_FILTER_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    nonzero_cells = (
        seeds.groupBy(F.col("seed").bitwiseAND(num_cells - 1))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _probe_bloom_filter(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    cell_values = cells[seeds.view(np.int64) & (len(cells) - 1)]
    candidates = np.flatnonzero(cell_values)
    for shift in _BLOOM_BIT_SHIFTS:
        candidates = candidates[
            cell_values[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _normalise_words(words: TokenizedTexts) -> TokenizedTexts:
    vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[words.codes]
    return TokenizedTexts(
        vocabulary,
        words.codes[is_nonempty],
        lengths_to_bounds(is_nonempty)[words.bounds],
    )


def _build_candidate_tiles(
    rules: SeedRules, seed_filter: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into tiles and yield those with a seed that passes the filter. Each window is in exactly one tile."""
    for block in iter_text_blocks(batches):
        words = _normalise_words(split_words(block["text"]))
        hashes, lengths = words.hashes(), np.diff(words.bounds)
        tile_counts = np.maximum(lengths - rules.window, 0) // _WINDOWS_PER_TILE + 1
        text_indices, tile_numbers = locate_in_segments(
            lengths_to_bounds(tile_counts * (lengths >= rules.min_item_words))
        )
        starts = words.bounds[text_indices] + tile_numbers * _WINDOWS_PER_TILE
        ends = np.minimum(
            starts + _WINDOWS_PER_TILE + rules.window - 1,
            words.bounds[text_indices + 1],
        )

        seeds = np.hstack(
            [
                _find_tile_seeds(mask, seed_filter, hashes, starts, ends)
                for mask in rules.masks
            ]
        )
        tile_indices, seed_values, offsets = seeds[
            :, np.argsort(seeds[0], kind="stable")
        ]
        candidate_tiles, seed_counts = np.unique(tile_indices, return_counts=True)
        seeds = pa.StructArray.from_arrays(
            [seed_values, offsets.astype(np.int32)], ["seed", "at"]
        )
        word_bounds = lengths_to_bounds((ends - starts)[candidate_tiles])
        candidate_indices, offsets = locate_in_segments(word_bounds)
        tile_words = hashes[starts[candidate_tiles][candidate_indices] + offsets].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "id": block["id"].take(text_indices[candidate_tiles]),
                "start": tile_numbers[candidate_tiles] * _WINDOWS_PER_TILE,
                "words": pa.ListArray.from_arrays(word_bounds, tile_words),
                "seeds": pa.ListArray.from_arrays(
                    lengths_to_bounds(seed_counts), seeds
                ),
            }
        )


def _find_tile_seeds(
    mask: str,
    seed_filter: Broadcast | None,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a mask's seeds that pass the filter as three rows: tile index, seed and offset within the tile."""
    num_seeds = max(len(hashes) - len(mask) + 1, 0)
    initial_hashes = np.full(num_seeds, zlib.crc32(mask.encode()), np.uint64)
    seeds = reduce(
        chain_hashes,
        (hashes[offset : offset + num_seeds] for offset in _mask_offsets(mask)),
        initial_hashes,
    )
    positions = (
        _probe_bloom_filter(seed_filter.value, seeds)
        if seed_filter
        else np.arange(num_seeds)
    )
    lower_bounds, upper_bounds = np.searchsorted(
        positions, [starts, ends - len(mask) + 1]
    )
    tile_indices, seed_numbers = locate_in_segments(
        lengths_to_bounds(np.maximum(upper_bounds - lower_bounds, 0))
    )
    positions = positions[lower_bounds[tile_indices] + seed_numbers]
    return np.stack(
        [
            tile_indices,
            seeds[positions].view(np.int64),
            positions - starts[tile_indices],
        ]
    )
