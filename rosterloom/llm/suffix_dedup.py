"""Remove long repeated byte strings (Lee et al., 2022) using a column-wise suffix index.

A single index over the corpus would need one iteration per byte of the longest document. Instead,
texts are split into short overlapping chunks such that identical strings fall in chunks with the same
anchor. The chunks are deduplicated and hash-partitioned by anchor into many small collections, which
``collection_bwt.py`` indexes independently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import flatten_bytes
from rosterloom.llm.collection_bwt import find_repeated_substrings
from rosterloom.llm.corpus import select_texts
from rosterloom.llm.pieces import CHUNK_KEY, chunk_texts
from rosterloom.llm.spans import merge_spans
from rosterloom.llm.steps import materialize_to_scratch, stored_step
from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.settings import get_shuffle_partitions

MIN_BYTES = 200
# Average number of distinct chunks per collection, and the maximum one anchor may contribute.
CHUNKS_PER_COLLECTION = 512


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    collection_pieces: int = CHUNKS_PER_COLLECTION,
) -> DataFrame:
    """Remove every occurrence of long repeated byte strings.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes.

    A byte is removed if it is in a string of ``min_bytes`` UTF-8 bytes that also occurs at another
    position in any document. No occurrence is retained, so duplicate documents are emptied and no
    tie-breaking is needed. ``kept`` is binary because a span may end inside a multi-byte character.
    Nothing is removed from null, empty or short texts. See ``corpus.py`` for handling of long texts,
    missing or duplicate IDs, extra columns and empty tables.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    spans = merge_spans(
        _find_repeated_spans(
            texts, min_bytes, max(min_bytes // 3, 1), collection_pieces
        )
    )
    spans = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    texts_with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    n_bytes = F.length("text").cast("long")
    gaps = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", n_bytes),
        _slice_text,
    )
    remaining_bytes = F.array_join(gaps.cast("array<string>"), "").cast("binary")
    return texts_with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", remaining_bytes.alias("kept")
    )


@stored_step
def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_length: int, collection_pieces: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of spans that together cover all repeated strings."""
    occurrences = _find_shared_chunks(texts, length, anchor_length)
    first_occurrence = F.min(F.struct("doc_id", "start", "end")).alias("first")
    chunks = occurrences.groupBy(*CHUNK_KEY).agg(
        F.count("*").alias("copies"), first_occurrence
    )
    chunks = materialize_to_scratch(
        chunks.withColumn("id", F.monotonically_increasing_id())
    )

    colliding_chunks = _find_colliding_chunks(chunks, texts)
    substring_repeats = _find_repeats_by_collection(
        colliding_chunks.filter(F.col("rivals") <= collection_pieces),
        length,
        collection_pieces,
    )
    # The boundaries of a frequent passage cause skew: one anchor accumulates ever more distinct chunks.
    # Re-chunk these into single windows, each its own anchor, so no two distinct chunks share an anchor.
    skewed_chunks = colliding_chunks.filter(F.col("rivals") > collection_pieces).select(
        F.col("id").alias("doc_id"), "text"
    )
    if not skewed_chunks.isEmpty():
        substring_repeats = substring_repeats.union(
            merge_spans(
                _find_repeated_spans(skewed_chunks, length, length, collection_pieces)
            )
        )

    full_chunk_repeats = chunks.filter("copies > 1").selectExpr(
        "id", "0", "first.end - first.start"
    )
    repeats = (
        substring_repeats.union(full_chunk_repeats)
        .toDF("id", "near", "far")
        .join(chunks.select("id", *CHUNK_KEY), "id")
    )
    return lookup_join(occurrences, repeats, CHUNK_KEY, "inner").selectExpr(
        "doc_id", "start + near AS start", "start + far AS end"
    )


@stored_step
def _find_shared_chunks(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return the chunks whose anchor occurs more than once."""
    chunks = materialize_to_scratch(
        chunk_texts(texts, _hash_text_bytes, length, anchor_length)
    )
    shared_anchors = chunks.groupBy("anchor").count().filter("count > 1")
    end = F.col("start") + F.col("windows") + length - 1
    return (
        lookup_join(chunks, shared_anchors, "anchor", "left_semi")
        .withColumn("end", end)
        .drop("windows")
    )


def _find_colliding_chunks(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``id`` and ``text`` of distinct chunks sharing an ``anchor``, with their count in ``rivals``."""
    anchor_counts = (
        chunks.groupBy("anchor").agg(F.count("*").alias("rivals")).filter("rivals > 1")
    )
    chunk_list = F.collect_list(
        F.struct("id", "anchor", "rivals", "first.start", "first.end")
    ).alias("wanted")
    chunks_by_doc = (
        lookup_join(chunks, anchor_counts, "anchor", "inner")
        .groupBy("first.doc_id")
        .agg(chunk_list)
    )
    chunks_with_text = F.transform(
        "wanted",
        lambda chunk: chunk.withField(
            "text", _slice_text(chunk["start"], chunk["end"])
        ),
    )
    return materialize_to_scratch(
        texts.join(chunks_by_doc, "doc_id")
        .select(F.inline(chunks_with_text))
        .drop("start", "end")
    )


def _find_repeats_by_collection(
    chunks: DataFrame, length: int, collection_pieces: int
) -> DataFrame:
    """Hash-partition chunks into collections by anchor and find the repeats within each."""
    num_collections = chunks.count() // collection_pieces + 1
    bucketed_chunks = chunks.withColumn(
        "collection", F.pmod(F.xxhash64("anchor"), F.lit(num_collections))
    )
    # Indexing costs far more per byte than reading, so small partitions must not be coalesced.
    num_partitions = min(num_collections, get_shuffle_partitions(chunks.sparkSession))
    return find_repeated_substrings(
        bucketed_chunks.repartition(num_partitions, "collection"), length
    )


def _slice_text(start: Column, end: Column) -> Column:
    return F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))


def _hash_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(texts)
    return (
        np.random.default_rng(0)
        .integers(1 << 64, size=256, dtype=np.uint64)
        .take(data),
        bounds,
    )
