"""An n-gram language model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of
every order. The mixture weights are bucketed by the frequency of the token's contexts. They are
learned by expectation-maximisation (EM) on leave-one-out counts: each training document is subtracted
from the counts and predicted from all the others. N-grams are not pruned and documents are not sampled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.arrays import lengths_to_bounds, locate_in_segments, segment_sums
from rosterloom.llm.corpus import select_texts
from rosterloom.llm.ngram_counts import (
    Block,
    unpack_response_counts,
    corpus_counts,
    build_token_blocks,
)
from rosterloom.llm.steps import materialize_to_scratch
from rosterloom.primitives.keyed import union_all

MAX_ORDER = 5
# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDOCOUNT = 0.1
_TOKENS_PER_SHARD = 1 << 20
# Bits per bin index. Frequencies and probabilities are binned by powers of four.
_BIN_BITS = 6
_EM_STEPS, _EM_TOLERANCE = 500, 1e-6


class TrainingTotals(NamedTuple):
    """The number of documents, tokens and distinct tokens (types) in the training set."""

    documents: int
    tokens: int
    types: int


@dataclass(frozen=True)
class InterpolatedModel:
    """A fitted model, stored as the corpus counts of its documents' n-grams.

    ``weights`` maps each bucket to the mixture weights of the uniform distribution and of orders 1 and up.
    Its size is bounded by the number of frequency bins, regardless of corpus size. Buckets without
    held-out events are omitted and fall back to equal weights over the orders whose context was seen.
    """

    blocks: DataFrame
    counts: DataFrame
    totals: TrainingTotals
    weights: dict[int, list[float]]

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        Both scores are log10 probabilities of the whole text: ``score`` under this model, and
        ``base_score`` under a unigram model with additive smoothing. ``n_known`` counts the tokens
        that occur in the training set.
        """
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        by_block = self.blocks.groupBy("block").cogroup(self.counts.groupBy("block"))
        return by_block.applyInArrow(
            partial(_score_block, self.totals, self.weights), schema
        )


def fit_language_model(
    docs: DataFrame, trains: Column, order: int = 3
) -> InterpolatedModel:
    """Train on the documents for which ``trains`` is true and return a model that scores all of ``docs``.

    Tokens are the ASCII-lowercased words plus one end token, so a null or empty text has only the end
    token. Duplicate texts are each counted. All out-of-vocabulary words share one slot of the uniform
    distribution, so every score is 0 if there are no training documents. See ``corpus.py`` for the
    handling of long texts, null and duplicate ids, extra columns and empty input.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}.")
    blocks = materialize_to_scratch(
        build_token_blocks(
            select_texts(docs, F.coalesce(trains, F.lit(False)).alias("trains"))
        )
    )
    sizes = blocks.select(F.inline(F.arrays_zip("trains", "lengths"))).agg(
        F.count_if("trains"),
        F.sum(F.when(F.col("trains"), F.col("lengths"))),
        F.sum("lengths"),
    )
    num_train_docs, num_train_tokens, total_tokens = (
        size or 0 for size in sizes.first()
    )
    num_shards = max(
        total_tokens // _TOKENS_PER_SHARD,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    counts_by_order = [
        corpus_counts(blocks, n, num_shards).withColumn("order", F.lit(n))
        for n in range(1, order + 1)
    ]
    totals = TrainingTotals(
        num_train_docs,
        num_train_tokens,
        counts_by_order[0].agg(F.sum("types")).first()[0] or 0,
    )
    counts = union_all(counts_by_order)
    return InterpolatedModel(
        blocks,
        counts,
        totals,
        _fit_interpolation_weights(blocks, counts, totals, order),
    )


def _fit_interpolation_weights(
    blocks: DataFrame, counts: DataFrame, totals: TrainingTotals, order: int
) -> dict[int, list]:
    """Fit each bucket's weights by running EM on a bounded-size histogram of its held-out events."""
    by_block = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    schema = "bucket long, cell long, events long, sums array<double>"
    cells = by_block.applyInArrow(partial(_build_held_out_histogram, totals), schema)
    means = F.array(
        *(F.sum(F.col("sums")[n]) / F.sum("events") for n in range(order + 1))
    )
    cells = cells.groupBy("bucket", "cell").agg(
        F.sum("events").alias("events"), means.alias("estimates")
    )
    weights = cells.groupBy("bucket").applyInArrow(
        _run_em, "bucket long, weights array<double>"
    )
    return dict(materialize_to_scratch(weights).collect())


def _iter_ngram_counts(
    block: Block, answers: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the training count and the block-local id of every token's n-gram."""
    orders = answers["order"].to_numpy()
    for order, ngrams in zip(np.unique(orders), block.ngrams()):
        counts = unpack_response_counts(answers.filter(orders == order))
        ngram_ids = np.unique(ngrams, return_inverse=True)[1]
        yield counts[ngram_ids].astype(np.int64), ngram_ids


def _estimate_probabilities(
    block: Block,
    counts: list[np.ndarray],
    num_docs: int,
    num_tokens: np.ndarray | int,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform distribution and under each order.

    The context of an n-gram is the (n-1)-gram ending at the previous token. Only the end token has no
    successor, and it is never a context, so the (n-1)-gram's count equals the context count.
    """
    context_counts = [np.broadcast_to(num_tokens, counts[0].shape)]
    context_counts += [
        block.previous(lower_order_counts, num_docs)
        for lower_order_counts in counts[:-1]
    ]
    buckets = _compute_bin_keys([np.minimum(context_counts[0], 1), *context_counts[1:]])
    estimates = (
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    )
    return buckets, [np.broadcast_to(1 / (vocab_size + 1), buckets.shape), *estimates]


def _compute_bin_keys(columns: list[np.ndarray]) -> np.ndarray:
    """Bin each column by powers of four, with a separate bin for 0, and pack the bins into one key per token."""
    keys = np.zeros(len(columns[0]), np.int64)
    for i, values in enumerate(columns):
        keys |= ((np.abs(np.frexp(values)[1]) // 2 + 1) * (values > 0)) << i * _BIN_BITS
    return keys


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights for the uniform distribution and for the orders whose context was seen."""
    seen = np.array(
        [
            True,
            *((bucket >> i * _BIN_BITS) % (1 << _BIN_BITS) > 0 for i in range(order)),
        ]
    )
    return seen / seen.sum()


def _build_held_out_histogram(
    totals: TrainingTotals, stored: pa.Table, answers: pa.Table
) -> pa.Table:
    """Predict each training token with its own document held out, and aggregate tokens with similar estimates."""
    block = Block.from_row(stored.to_pylist()[0])
    doc_indices = locate_in_segments(lengths_to_bounds(block.lengths))[0]
    leave_one_out_counts = []
    for counts, ngram_ids in _iter_ngram_counts(block, answers):
        _, pair_ids, in_doc_counts = np.unique(
            doc_indices << 32 | ngram_ids, return_inverse=True, return_counts=True
        )
        leave_one_out_counts.append(counts - in_doc_counts[pair_ids])
    num_tokens = totals.tokens - block.lengths[doc_indices]
    buckets, estimates = _estimate_probabilities(
        block, leave_one_out_counts, totals.documents - 1, num_tokens, totals.types
    )
    is_training = block.trains[doc_indices]
    cell_bits = MAX_ORDER * _BIN_BITS
    cells, cell_indices = np.unique(
        (buckets << cell_bits | _compute_bin_keys(estimates[1:]))[is_training],
        return_inverse=True,
    )
    sums = np.column_stack(
        [np.bincount(cell_indices, estimate[is_training]) for estimate in estimates]
    )
    sums = pa.ListArray.from_arrays(
        np.arange(len(cells) + 1) * len(estimates), sums.ravel().astype(float)
    )
    columns = [cells >> cell_bits, cells, np.bincount(cell_indices), sums]
    return pa.table(columns, ["bucket", "cell", "events", "sums"])


def _run_em(cells: pa.Table) -> pa.Table:
    """Run EM for one bucket. A uniform prior worth one pseudo-event keeps every relevant weight above 0."""
    bucket = cells["bucket"][0].as_py()
    event_counts = cells["events"].to_numpy()
    estimates = (
        cells["estimates"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
    )
    weights = prior = _uniform_weights(bucket, estimates.shape[1] - 1)
    for _ in range(_EM_STEPS):
        expected_counts = (
            weights * (event_counts / (estimates @ weights) @ estimates) + prior
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    totals: TrainingTotals,
    weights: dict[int, list],
    stored: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = Block.from_row(stored.to_pylist()[0])
    counts = [count for count, _ in _iter_ngram_counts(block, answers)]
    buckets, estimates = _estimate_probabilities(block, counts, *totals)
    buckets = pa.array(buckets).dictionary_encode()
    distinct_buckets = buckets.dictionary.tolist()
    bucket_indices = buckets.indices.to_numpy()
    bucket_weights = [
        weights.get(bucket, _uniform_weights(bucket, len(counts)))
        for bucket in distinct_buckets
    ]
    interpolated_probs = sum(
        weight[bucket_indices] * estimate
        for weight, estimate in zip(np.transpose(bucket_weights), estimates)
    )
    smoothed_total = totals.tokens + BASELINE_PSEUDOCOUNT * (totals.types + 1)
    baseline_probs = (counts[0] + BASELINE_PSEUDOCOUNT) / smoothed_total
    bounds = lengths_to_bounds(block.lengths)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": block.lengths,
            "n_known": segment_sums(counts[0] > 0, bounds),
            "base_score": np.add.reduceat(np.log10(baseline_probs), bounds[:-1]),
            "score": np.add.reduceat(np.log10(interpolated_probs), bounds[:-1]),
        }
    )
