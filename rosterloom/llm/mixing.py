"""Mix sources to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. For every output
shard, the number of slots per source is sampled from a multinomial. A source's slots are mapped to its
blocks by a new pseudorandom permutation in every epoch, and the blocks are joined on that index. The
plan is built from word counts alone; text is shuffled only when the blocks are requested.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import lengths_to_bounds, chain_hashes, locate_in_segments
from rosterloom.llm.corpus import (
    WORD,
    join_findings,
    evaluate_once,
    select_texts,
    extract_words,
)
from rosterloom.llm.steps import materialize_to_scratch
from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.ordering import (
    with_row_numbers,
    with_running_aggregates,
    running_sum,
)

_WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"
# Maximum number of shards in a shard group (the ``stretch`` column). Each group gets an even share of
# every source's slots, so groups are sampled independently and their size is bounded.
SHARDS_PER_STRETCH = 64
_SLOTS_PER_TASK = 1 << 20
_FEISTEL_ROUNDS = 6
_SLOT_SCHEMA = "shard long, position long, source string, source_rank long, epoch long, block long, n_words long"


@dataclass(frozen=True)
class MixRules:
    """Mix settings: output size relative to the corpus, epoch limit per source, and shard layout."""

    total_share: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. ``slots`` has one row per output block."""

    texts: DataFrame
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each ``doc_id`` with its ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        segments = self.packed.select("doc_id", "source_rank", F.inline(self._pieces()))
        words_taken = F.greatest(
            F.least(F.col("length"), F.col("n_words") - F.col("at")), F.lit(0)
        )
        used_by_doc = segments.join(self.slots, ["source_rank", "block"]).groupBy(
            "doc_id"
        )
        documents = self.packed.join(
            used_by_doc.agg(F.sum(words_taken).alias("taken")), "doc_id", "left"
        )
        return lookup_join(documents, self.sources, "source_rank").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the blocks: ``shard``, ``position``, ``source``, ``epoch``, ``n_words``, ``doc_ids`` and ``text``.

        Words keep their trailing whitespace, and documents are separated by a newline.
        """

        def with_text(segment: Column) -> Column:
            words = F.slice(
                "words",
                (segment["first"] + 1).cast("int"),
                segment["length"].cast("int"),
            )
            return segment.withField("text", F.array_join(words, ""))

        documents = join_findings(self.texts.select("doc_id", "text"), self.packed)
        documents = documents.withColumn(
            "words", evaluate_once(extract_words("text", _WORD_AND_SPACE))
        )
        segments = documents.select(
            "doc_id", "source_rank", F.inline(F.transform(self._pieces(), with_text))
        )
        parts = F.sort_array(
            F.collect_list(F.struct("at", "length", "doc_id", "text"))
        ).alias("parts")
        blocks = segments.groupBy("source_rank", "block").agg(
            parts, F.sum("length").alias("length")
        )

        text = F.array_join("parts.text", "\n")
        truncated = F.array_join(
            F.slice(
                extract_words(text, _WORD_AND_SPACE), 1, F.col("n_words").cast("int")
            ),
            "",
        )
        return self.slots.join(blocks, ["source_rank", "block"]).select(
            "shard",
            "position",
            "source",
            "epoch",
            "n_words",
            F.filter("parts", lambda part: part["at"] < F.col("n_words"))[
                "doc_id"
            ].alias("doc_ids"),
            F.when(F.col("n_words") < F.col("length"), truncated)
            .otherwise(text)
            .alias("text"),
        )

    def _pieces(self) -> Column:
        """Split a document into segments: ``block``, offset ``at`` in the block, ``first`` word and ``length``."""
        block_words = self.block_words
        return F.expr(f"""
            transform(
                IF(size > 0, sequence(offset div {block_words}, (offset + size - 1) div {block_words}), array()),
                block -> struct(
                    block AS block,
                    greatest(offset - block * {block_words}, 0) AS at,
                    greatest(block * {block_words} - offset, 0) AS first,
                    least(offset + size, (block + 1) * {block_words}) - greatest(offset, block * {block_words}) AS length
                )
            )
        """)


def cycling_weights(*weights: float) -> Column:
    """Return a weight column that cycles through ``weights`` in ``source_rank`` order."""
    return F.lit(list(map(float, weights)))[F.col("source_rank") % len(weights)]


def mix_sources(
    docs: DataFrame, weight: Column, rules: MixRules = MixRules()
) -> MixPlan:
    """Plan a mix in which every ``source`` contributes its target word count, rounded.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``, the zero-based
    rank of the source in code point order. A null source is a separate source and ranks last. A null or
    negative weight is treated as 0. A target is capped at ``rules.max_epochs`` times the source's size,
    and the excess is redistributed to the other sources by weight. Only an epoch's last block is partial.

    Null and empty texts have size 0 and are never sampled. Duplicates are separate documents, and ties
    in the seeded order are broken by id, so the result is deterministic. Long texts span blocks. See
    ``corpus.py`` for the handling of missing and duplicate ids, extra columns and empty tables.
    """
    texts = select_texts(docs, F.col("source").cast("string"))
    doc_sizes = materialize_to_scratch(
        texts.select(
            "doc_id", "source", F.size(extract_words("text")).cast("long").alias("size")
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("is_null", F.col("source").isNull())
    sources = with_row_numbers(
        sources, ["is_null", "source"], "source_rank", start=0
    ).drop("is_null")
    sources = _compute_source_targets(
        materialize_to_scratch(
            sources.withColumn("weight", F.greatest(weight, F.lit(0.0)))
        ),
        rules,
    )

    shuffled = lookup_join(doc_sizes, sources, "source").select(
        "doc_id",
        "source_rank",
        "size",
        F.xxhash64("doc_id", F.lit(rules.seed)).alias("draw"),
    )
    packed = with_running_aggregates(
        shuffled, ["source_rank"], ["draw", "doc_id"], offset=running_sum(F.col("size"))
    )
    return MixPlan(
        texts,
        sources,
        packed,
        materialize_to_scratch(_build_slots(sources, rules)),
        rules.block_words,
    )


def _compute_source_targets(sources: DataFrame, rules: MixRules) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources fill the mix."""
    max_words = F.col("source_size") * rules.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * rules.total_share
            - F.zeroifnull(F.sum(F.when(is_capped, max_words))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _build_slots(sources: DataFrame, rules: MixRules) -> DataFrame:
    """Return one row per slot with its ``shard``, ``position``, source, ``epoch``, ``block`` and ``n_words``."""
    block_words = rules.block_words
    quotas = sources.filter("source_size > 0").selectExpr(
        "source",
        "source_rank",
        "source_size",
        "bigint(round(target)) AS words",
        f"(source_size + {block_words - 1}) div {block_words} AS blocks",
        f"words div source_size * blocks + (words % source_size + {block_words - 1}) div {block_words} AS quota",
    )
    total_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    num_groups = max(
        math.ceil(total_slots / (SHARDS_PER_STRETCH * rules.shard_blocks)), 1
    )
    shards_per_group = math.ceil(total_slots / (num_groups * rules.shard_blocks))
    allocations = (
        quotas.filter("quota > 0")
        .withColumn("parts", F.least("quota", F.lit(num_groups)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .selectExpr(
            "*",
            f"(part * {num_groups} + pmod(xxhash64(source), {num_groups})) div parts AS stretch",
            "quota * part div parts AS first_slot",
            "quota * (part + 1) div parts - first_slot AS owed",
            f"xxhash64(source, {rules.seed}) AS key",
        )
        .repartition(total_slots // _SLOTS_PER_TASK + 1, "stretch")
    )
    return allocations.groupBy("stretch").applyInArrow(
        lambda rows: _assign_shard_slots(rows, shards_per_group, rules), _SLOT_SCHEMA
    )


def _assign_shard_slots(
    allocations: pa.Table, num_shards: int, rules: MixRules
) -> pa.Table:
    """Assign each slot in a shard group a source and that source's next block in permuted order."""
    allocations, group_id = (
        allocations.sort_by("source_rank"),
        allocations["stretch"][0].as_py(),
    )
    quotas = allocations["owed"].to_numpy()
    shard_sources = list(
        _sample_shard_sources(
            quotas, num_shards, np.random.default_rng([rules.seed, group_id])
        )
    )
    shard, position = locate_in_segments(
        lengths_to_bounds(list(map(len, shard_sources)))
    )
    source_indexes = np.concatenate(shard_sources)
    slot_offsets = np.empty(len(shard), np.int64)
    slot_offsets[np.argsort(source_indexes, kind="stable")] = locate_in_segments(
        lengths_to_bounds(quotas)
    )[1]

    slots = allocations.take(source_indexes)
    first_slot, num_blocks, source_size, target_words, key = (
        slots[name].to_numpy()
        for name in ("first_slot", "blocks", "source_size", "words", "key")
    )
    epoch, block_index = np.divmod(first_slot + slot_offsets, num_blocks)
    remaining_words = (
        np.minimum(source_size, target_words - epoch * source_size)
        - block_index * rules.block_words
    )
    return pa.table(
        {
            "shard": group_id * num_shards + shard,
            "position": position,
            "source": slots["source"],
            "source_rank": slots["source_rank"],
            "epoch": epoch,
            "block": permute(
                block_index, source_size // rules.block_words, key ^ epoch
            ),
            "n_words": np.minimum(remaining_words, rules.block_words),
        }
    )


def _sample_shard_sources(
    quotas: np.ndarray, num_shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the source index of every slot, one array per shard.

    Each shard's counts are sampled from a multinomial over the sources' remaining quotas, and draws
    that exceed a quota are resampled. The counts vary between shards, but the totals are exact.
    """
    for remaining_shards in range(num_shards, 0, -1):
        remaining = quotas.copy()
        reserved = quotas.sum() * (remaining_shards - 1) // remaining_shards
        while unfilled := remaining.sum() - reserved:
            remaining -= np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
        yield rng.permutation(np.repeat(np.arange(len(quotas)), quotas - remaining))
        quotas = remaining


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``; out-of-range indexes are unchanged.

    Uses cycle walking: a Feistel network over the next power of four is applied until the value is in range.
    """
    values, sizes, keys = (
        column.astype(np.uint64) for column in (indexes, sizes, keys)
    )
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits = half_bits[pending]
        round_key = keys[pending]
        left, right = np.divmod(values[pending], 1 << bits)
        for _ in range(_FEISTEL_ROUNDS):
            round_key = chain_hashes(round_key, bits)
            left, right = right, left ^ chain_hashes(
                chain_hashes(right, round_key), round_key
            ) >> (64 - bits)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
