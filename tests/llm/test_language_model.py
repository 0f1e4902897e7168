"""Tests that scores match an in-memory reference model and that weights maximise held-out likelihood and generalise."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterloom.llm import language_model, ngram_counts
from rosterloom.llm.language_model import fit_language_model
from rosterloom.llm.ngram_counts import pack, unpack
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    table,
    create_dirty_table,
)


def generate_markov_texts(num_texts):
    """Generate texts from a noisy second-order Markov chain."""
    rng = random.Random(0)
    for _ in range(num_texts):
        chain = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randint(5, 120)):
            chain.append(
                (chain[-1] + 7 * chain[-2]) % 30
                if rng.random() < 0.7
                else rng.randrange(30)
            )
        yield " ".join(f"w{word}" for word in chain)


def ngrams(text):
    padded = ("\t", "\t", *brute_force.tokens_of(text))
    return [
        (window[2:], window[1:], window)
        for window in brute_force.sliding_windows(padded, 3)
    ]


def count(texts):
    gram_counts = Counter(
        gram for text in texts for token_grams in ngrams(text) for gram in token_grams
    )
    return gram_counts, Counter(gram[:-1] for gram in gram_counts.elements())


def compute_token_estimates(text, gram_counts, context_counts, vocab_size):
    """Yield each token's bucket and its uniform, unigram, bigram and trigram probability estimates."""
    for token_grams in ngrams(text):
        counts_by_order = [
            min(context_counts[()], 1),
            *(context_counts[gram[:-1]] for gram in token_grams[1:]),
        ]
        bucket = sum(
            n.bit_length() // 2 + 1 << 6 * i for i, n in enumerate(counts_by_order) if n
        )
        yield bucket, np.array(
            [
                1 / (vocab_size + 1),
                *(gram_counts[g] / max(context_counts[g[:-1]], 1) for g in token_grams),
            ]
        )


@pytest.mark.parametrize("fan_out", [3, ngram_counts.FAN_OUT])
def test_scores_match_reference_model_on_dirty_input_regardless_of_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(ngram_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", 1500)
    texts = [
        *generate_markov_texts(60),
        generate_text(1, 20_000),
        "W1 w2 </s> <s>",
        "W1 w2 </s> <s>",
        *EDGE_CASE_TEXTS,
    ]
    train_mask = [doc_id % 4 != 0 for doc_id in range(len(texts))]
    model = fit_language_model(
        create_dirty_table(spark, texts), F.when(F.col("doc_id") % 4 != 0, True)
    )
    gram_counts, context_counts = count(
        text for text, is_train in zip(texts, train_mask) if is_train
    )
    vocab_size = sum(len(gram) == 1 for gram in gram_counts)
    assert model.totals == (sum(train_mask), context_counts[()], vocab_size)

    def get_weights(bucket):
        active_orders = np.array([True, True, bucket >= 1 << 6, bucket >= 1 << 12])
        return model.weights.get(bucket, active_orders / active_orders.sum())

    def compute_score(text):
        probabilities = (
            get_weights(bucket) @ estimates
            for bucket, estimates in compute_token_estimates(
                text, gram_counts, context_counts, vocab_size
            )
        )
        return sum(map(math.log10, probabilities))

    expected = [
        (*baseline, compute_score(text))
        for text, baseline in zip(
            texts, brute_force.compute_unigram_scores(texts, train_mask)
        )
    ]
    result = collect_in_doc_order(
        model.scores(), "n_tokens", "n_known", "base_score", "score"
    )
    np.testing.assert_allclose(result, expected, rtol=1e-9)


def test_weights_match_exact_em_and_beat_baseline_on_unseen_texts(spark):
    texts = list(generate_markov_texts(150))
    model = fit_language_model(table(spark, texts), F.col("doc_id") < 120)
    gram_counts, context_counts = count(texts[:120])
    held_out = []
    for text in texts[:120]:
        doc_gram_counts, doc_context_counts = count([text])
        held_out += compute_token_estimates(
            text,
            gram_counts - doc_gram_counts,
            context_counts - doc_context_counts,
            model.totals.types,
        )
    for bucket, weights in model.weights.items():
        estimates = np.array(
            [
                token_estimates
                for token_bucket, token_estimates in held_out
                if token_bucket == bucket
            ]
        )
        em_weights = np.full(4, 0.25)
        for _ in range(300):
            em_weights = em_weights * (
                estimates / (estimates @ em_weights)[:, None]
            ).mean(axis=0)
        loss = np.log(estimates @ em_weights).sum() - np.log(estimates @ weights).sum()
        assert sum(weights) == pytest.approx(1) and loss < 1 + 0.005 * len(estimates)
    base_score, score = np.sum(
        collect_in_doc_order(model.scores(), "base_score", "score")[120:], axis=0
    )
    assert score > 0.75 * base_score


def test_scores_are_zero_without_training_documents(spark):
    scores = fit_language_model(table(spark, ["a b", None]), F.lit(False)).scores()
    assert (
        collect_in_doc_order(scores, "held_out", "n_known", "base_score", "score")
        == [(True, 0, 0, 0)] * 2
    )
    assert fit_language_model(table(spark, []), F.lit(True)).scores().collect() == []


@given(st.lists(st.integers(0, (1 << 64) - 1), min_size=1))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values
