"""Deduplicate passages across documents using a compacted de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1 words. Its source
coordinate is the document and word offset of its first occurrence. Edges shared by multiple
documents are compacted into non-branching paths. A document that enters such a path traverses all
of it, so matching the first edge is enough to locate the whole passage. The passage is removed
after its words are verified against those at the source coordinates.

The graph is built only from distinct chunks (``pieces.py``) that may contain a shared edge, so
unique text and additional copies of a passage cost one narrow row per chunk, not one row per word.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.llm.arrays import (
    lengths_to_bounds,
    chain_hashes,
    locate_in_segments,
    rolling_reduce,
    split_words,
    iter_text_blocks,
)
from rosterloom.llm.corpus import join_findings, select_texts
from rosterloom.llm.pieces import CHUNK_KEY, chunk_texts, get_adjacent_symbols
from rosterloom.llm.spans import merge_spans
from rosterloom.llm.steps import materialize_to_scratch, stored_step
from rosterloom.primitives.keyed import lookup_join

MIN_WORDS = 50
_EDGE_KEY = ("anchor", "kmer")
_EDGE_OCCURRENCE_SCHEMA = (
    "anchor long, digest long, offset int, kmer long, doc_id long, at int, last_doc long, "
    "before int, after int"
)
_SPANS_PER_ROW = 1024
_SPAN_FIELDS = ("start", "end", "source_doc", "source_start")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text``.

    A word is removed if it is in a window of ``min_words`` words that also occurs in a document with
    a smaller ID, so the first copy and repeats within a single document are preserved. Each span is
    (start, end, source_doc, source_start) with zero-based word offsets, and spans may overlap. The
    remaining words are joined with single spaces. Nothing is removed from null, empty or short texts.
    See ``corpus.py`` for handling of long texts, missing or duplicate IDs, extra columns and empty tables.
    """
    texts = select_texts(docs)
    candidates = _with_source_digests(_path_spans(texts, min_words), texts)
    span_schema = ", ".join(f"{name}: long" for name in _SPAN_FIELDS)
    schema = f"doc_id long, n_words long, n_removed long, spans array<struct<{span_schema}>>, text string"
    return join_findings(texts, candidates, "left").mapInArrow(
        _remove_verified_spans, schema
    )


@stored_step
def _path_spans(texts: DataFrame, k: int) -> DataFrame:
    """Find spans that match a path in an earlier document, where they start at ``start + shift``."""
    occurrences = _find_shared_chunks(texts, k)
    chunks = occurrences.groupBy(*CHUNK_KEY).agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"),
        F.max("doc_id").alias("last_doc"),
    )
    chunk_list = F.collect_list(
        F.struct("first.start", "first.windows", *CHUNK_KEY, "last_doc")
    )
    chunks_by_doc = chunks.groupBy("first.doc_id").agg(
        F.sort_array(chunk_list).alias("pieces")
    )
    edge_occurrences = materialize_to_scratch(
        join_findings(texts, chunks_by_doc).mapInArrow(
            partial(_emit_edge_occurrences, k), _EDGE_OCCURRENCE_SCHEMA
        )
    )

    path_starts = lookup_join(
        edge_occurrences.select(*CHUNK_KEY, "offset", "kmer"),
        _compact_paths(edge_occurrences),
        _EDGE_KEY,
        "inner",
    )
    start = F.col("start") + F.col("offset")
    spans = lookup_join(occurrences, path_starts, CHUNK_KEY, "inner").select(
        "doc_id",
        "source_doc",
        (F.col("source_start") - start).alias("shift"),
        start.alias("start"),
        (start + F.col("edges") + k - 1).alias("end"),
    )
    return merge_spans(
        spans.filter("doc_id > source_doc"), ["doc_id", "source_doc", "shift"]
    )


@stored_step
def _find_shared_chunks(texts: DataFrame, k: int) -> DataFrame:
    """Return the chunks whose anchor occurs in more than one document."""
    chunks = materialize_to_scratch(
        chunk_texts(texts, _hash_text_words, k, max(k // 3, 1), with_neighbours=True)
    )
    anchors = chunks.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    return lookup_join(chunks, anchors.filter("is_shared"), "anchor", "left_semi")


@stored_step
def _compact_paths(uses: DataFrame) -> DataFrame:
    """Return the first edge, source coordinate and ``edges`` count of each maximal non-branching path.

    A node is non-branching if its incoming edge is always followed by the same word and its outgoing
    edge is always preceded by the same word. The two edges then always occur together, so their source
    coordinates are adjacent. These serve as the node's join key and order the path without iteration.
    """
    edges = uses.groupBy(*_EDGE_KEY).agg(
        F.min("doc_id").alias("source_doc"),
        F.min_by("at", "doc_id").alias("node"),
        F.max("last_doc").alias("last_doc"),
        (F.min("before") == F.max("before")).alias("one_way_in"),
        (F.min("after") == F.max("after")).alias("one_way_out"),
    )
    edges = materialize_to_scratch(
        edges.filter("source_doc < last_doc").drop("last_doc")
    )
    incoming_edges = edges.select(
        "source_doc", (F.col("node") + 1).alias("node"), "one_way_out"
    )
    nodes = incoming_edges.join(
        edges.drop("one_way_out"), ["source_doc", "node"], "full"
    )
    junctions = nodes.filter("(one_way_out AND one_way_in) IS NOT TRUE")
    next_junction = F.lead("node").over(
        Window.partitionBy("source_doc").orderBy("node")
    )
    return junctions.select(
        *_EDGE_KEY,
        "source_doc",
        F.col("node").alias("source_start"),
        (next_junction - F.col("node")).alias("edges"),
    ).dropna(subset="kmer")


@stored_step
def _with_source_digests(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's candidate spans into ``claims``, each with a digest of its source words."""
    source_key = ["source_doc", "source_start", "source_end"]
    spans = spans.selectExpr(
        "*", "start + shift AS source_start", "end + shift AS source_end"
    )
    source_spans = spans.select(*source_key).distinct()
    bucket_counts = source_spans.groupBy("source_doc").agg(
        F.ceil(F.count("*") / _SPANS_PER_ROW).alias("parts")
    )
    source_spans = (
        lookup_join(source_spans, bucket_counts, "source_doc", "inner")
        .groupBy(
            F.col("source_doc").alias("doc_id"),
            F.pmod(F.xxhash64(*source_key), "parts").alias("part"),
        )
        .agg(F.collect_list(F.array("source_start", "source_end")).alias("wanted"))
    )
    schema = "source_doc long, source_start long, source_end long, digest binary"
    digests = join_findings(texts, source_spans).mapInArrow(
        _digest_source_spans, schema
    )
    candidates = F.sort_array(F.collect_list(F.struct(*_SPAN_FIELDS, "digest"))).alias(
        "claims"
    )
    return (
        lookup_join(spans, digests, source_key, "inner")
        .groupBy("doc_id")
        .agg(candidates)
    )


def _hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes(), words.bounds


def _emit_edge_occurrences(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window of the listed chunks. ``at`` is the window's first offset in its document."""
    for block in iter_text_blocks(batches):
        hashes, bounds = _hash_text_words(block["text"])
        chunks = block["pieces"].flatten()
        chunk_indices, offsets = locate_in_segments(
            lengths_to_bounds(chunks.field("windows").to_numpy())
        )
        doc_indices = (
            block["pieces"]
            .value_parent_indices()
            .to_numpy()
            .astype(np.int64)[chunk_indices]
        )
        doc_offsets = chunks.field("start").to_numpy()[chunk_indices] + offsets
        starts = bounds[doc_indices] + doc_offsets
        kmers = rolling_reduce(hashes, k)[starts]
        doc_kmer_hashes = chain_hashes(kmers, doc_indices.view(np.uint64))
        _, first_indices, inverse = np.unique(
            doc_kmer_hashes, return_index=True, return_inverse=True
        )
        before, after = get_adjacent_symbols(
            hashes, bounds, doc_indices, starts, starts + k
        )
        yield pa.record_batch(
            {
                **{name: chunks.field(name).take(chunk_indices) for name in CHUNK_KEY},
                "offset": offsets.astype(np.int32),
                "kmer": kmers.view(np.int64),
                "doc_id": block["doc_id"].take(doc_indices),
                "at": doc_offsets[first_indices[inverse]].astype(np.int32),
                "last_doc": chunks.field("last_doc").take(chunk_indices),
                "before": before.astype(np.int32),
                "after": after.astype(np.int32),
            }
        )


def _digest_source_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows = []
        for source in block.to_pylist():
            words = source["text"].encode().split()
            rows += [
                (source["doc_id"], *span, _digest_words(words[slice(*span)]))
                for span in source["wanted"]
            ]
        yield pa.record_batch(
            list(zip(*rows)), ["source_doc", "source_start", "source_end", "digest"]
        )


def _remove_verified_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
    for block in iter_text_blocks(batches):
        word_counts, removed_counts, spans, texts = zip(
            *map(_remove_document_spans, block.to_pylist())
        )
        columns = [
            block["doc_id"],
            word_counts,
            removed_counts,
            pa.array(spans, span_type),
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "spans", "text"]
        )


def _remove_document_spans(document: dict) -> tuple[int, int, list[dict], bytes]:
    words = document["text"].encode().split()
    candidates = document["claims"] or []
    verified_spans = [
        span
        for span in candidates
        if _digest_words(words[span["start"] : span["end"]]) == span["digest"]
    ]
    keep_mask = np.ones(len(words), bool)
    for span in verified_spans:
        keep_mask[span["start"] : span["end"]] = False
    remaining_words = list(compress(words, keep_mask.tobytes()))
    return (
        len(words),
        len(words) - len(remaining_words),
        verified_spans,
        b" ".join(remaining_words),
    )


def _digest_words(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()
