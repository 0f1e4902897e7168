"""Quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import (
    TokenizedTexts,
    chain_hashes,
    span_coverage_mask,
    segment_sums,
    rolling_reduce,
    flatten_bytes,
    split_words,
    iter_text_blocks,
    enumerate_segment_windows,
)
from rosterloom.llm.corpus import select_texts
from rosterloom.llm.robust_distance import chi_square_quantile, compute_robust_distances
from rosterloom.llm.steps import materialize_to_scratch
from rosterloom.primitives.keyed import lookup_join, union_all

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted_words",
    "n_letterless_words",
)

# (expression, scale) pairs, where the scale is a difference considered normal in any source. Square
# roots stabilise the variance of small ratios. Length is excluded: a long text is not low quality.
FEATURES = (
    ("ln(word_chars / n_words)", 0.1),
    ("sqrt(n_symbols / n_words)", 0.1),
    ("sqrt(n_shouted_words / n_words)", 0.1),
    ("sqrt(n_letterless_words / n_words)", 0.1),
    ("sqrt(n_dup_lines / n_lines)", 0.15),
    ("sqrt(n_repeat_words / n_words)", 0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # Fraction of each group used to fit its MCD estimate.
    support: float = 0.75
    # Fraction of normally distributed vectors that would pass the outlier test.
    confidence: float = 0.9999
    # Groups with fewer documents are too small to fit separately and share a pooled estimate.
    min_group: int = 30


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``STATISTICS`` for every document.

    Only non-blank lines are counted, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts words inside a ``REPEAT_WINDOW``-word window that occurs more than once
    in the text. ``n_shouted_words`` counts all-uppercase words.
    """
    texts = select_texts(
        docs, F.col("lang").cast("string"), F.col("source").cast("string")
    )
    statistics_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return texts.mapInArrow(
        _compute_block_statistics,
        f"doc_id long, lang string, source string, {statistics_schema}",
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and the robust ``distance``.

    Documents that fail a fixed threshold, including null and empty texts, have a null distance and are
    excluded from fitting. Any other document is kept unless its Mahalanobis distance from the MCD
    estimate for its language and source exceeds the ``rules.confidence`` quantile. A null language or
    source is a distinct value. Duplicates count separately and get the same result within a group. See
    ``corpus.py`` for the handling of long texts, missing and duplicate ids, extra columns and empty tables.
    """
    is_too_short = F.col("n_words") < max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    statistics = materialize_to_scratch(
        compute_text_statistics(docs).withColumn(
            "base_failed", is_too_short | is_repetitive
        )
    )
    points = _build_grouped_vectors(
        statistics.filter(~F.col("base_failed")), rules.min_group
    )
    distances = compute_robust_distances(points, len(FEATURES), rules.support)
    is_inlier = F.col("squared_distance") <= chi_square_quantile(
        rules.confidence, len(FEATURES)
    )
    return union_all([distances, statistics.filter("base_failed")]).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.coalesce(is_inlier, F.lit(False)).alias("kept"),
        F.sqrt("squared_distance").alias("distance"),
    )


def _build_grouped_vectors(statistics: DataFrame, min_group_size: int) -> DataFrame:
    vector = F.array(*(F.expr(feature) / scale for feature, scale in FEATURES))
    group_key = F.to_json(F.struct("lang", "source"))
    points = statistics.withColumns({"group": group_key, "vector": vector})
    with_group_size = lookup_join(
        points, points.groupBy("group").count(), "group", "inner"
    )
    pooled_key = F.when(F.col("count") >= min_group_size, F.col("group")).otherwise(
        "small groups"
    )
    return materialize_to_scratch(
        with_group_size.withColumn("group", pooled_key).drop("count")
    )


def _compute_block_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        columns = {name: block[name] for name in ("doc_id", "lang", "source")}
        counts = (
            _compute_word_statistics(words)
            | _compute_line_statistics(block["text"])
            | {"n_repeat_words": _count_repeated_words(words)}
        )
        yield pa.record_batch(columns | {name: counts[name] for name in STATISTICS})


def _compute_word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    vocabulary_bytes, bounds = flatten_bytes(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    per_word = {
        "word_chars": lengths,
        "n_symbols": segment_sums(
            np.isin(np.arange(256), list(SYMBOLS))[vocabulary_bytes], bounds
        ),
        "n_shouted_words": np.asarray(pc.utf8_is_upper(words.vocabulary))
        & (lengths > 1),
        "n_letterless_words": ~np.asarray(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
    }
    totals = {
        name: segment_sums(values[words.codes], words.bounds)
        for name, values in per_word.items()
    }
    return totals | {"n_words": np.diff(words.bounds)}


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_indexes = lines.value_parent_indices().to_numpy().astype(np.int64)[has_word]
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(text_indexes, minlength=len(texts))
    distinct_counts = np.bincount(
        np.unique(text_indexes << 32 | line_codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    word_hashes = np.random.default_rng(0).integers(
        1 << 64, size=len(words.vocabulary), dtype=np.uint64
    )
    text_indexes, _, starts = enumerate_segment_windows(words.bounds, REPEAT_WINDOW)
    window_hashes = chain_hashes(
        rolling_reduce(word_hashes[words.codes], REPEAT_WINDOW)[starts],
        text_indexes.view(np.uint64),
    )
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    starts = starts[counts[inverse] > 1]
    return segment_sums(
        span_coverage_mask(starts, starts + REPEAT_WINDOW, len(words.codes)),
        words.bounds,
    )
