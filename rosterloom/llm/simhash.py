"""Group near-duplicates using SimHash fingerprints (Charikar, 2002) and a vantage-point tree."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.corpus import select_texts
from rosterloom.llm.steps import materialize_to_scratch
from rosterloom.llm.vantage_tree import find_close_pairs, find_spanning_links
from rosterloom.primitives.components import connected_components
from rosterloom.primitives.keyed import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a long.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, so a tie gives 0.
    Shingles are ASCII-lowercased and repeats are counted. A text shorter than a shingle is treated as
    one shingle. A null or empty text has fingerprint 0.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and grouping is transitive.
    Exact duplicates share a fingerprint, as do all texts without words, and are searched only once. See
    ``corpus.py`` for the handling of long texts, missing and duplicate ids, extra columns and empty tables.
    """
    fingerprints = materialize_to_scratch(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = _deduplicate_fingerprints(fingerprints)
    # Co-locate each node's edges so the spanning forests of overlapping shards merge in the first step.
    edges = find_spanning_links(distinct_fingerprints, max_distance).repartition("node")
    parents = connected_components(edges).withColumnRenamed("node", "id")
    components = distinct_fingerprints.join(parents, "id", "left").select(
        "fingerprint", F.coalesce("parent", "id").alias("component_id")
    )
    return lookup_join(fingerprints, components, "fingerprint", "inner")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``left``, ``right`` and ``distance`` for near-duplicate fingerprints, each keyed by its smallest id."""
    return find_close_pairs(_deduplicate_fingerprints(fingerprints), max_distance)


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    return materialize_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = (
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": np.fromiter(fingerprints, np.int64),
            }
        )


def _compute_simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]
