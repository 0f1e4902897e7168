"""Tests for text statistics, robust distance estimation and the resulting quality verdicts."""

import numpy as np
import pyarrow as pa

from rosterloom.llm.quality import evaluate_quality
from rosterloom.llm.robust_distance import chi_square_quantile, compute_robust_distances
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_in_doc_order,
    generate_text,
    table,
    generate_overlapping_texts,
    create_dirty_table,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force_on_dirty_input(spark):
    text_at_repeat_limit = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(3, 19),
        generate_text(3, 20),
        text_at_repeat_limit,
        generate_text(1, 15) * 3,
        generate_text(4, 200_000),
        "a\na\r\na\n \n \n",
    ]
    texts += (
        generate_overlapping_texts(5, 40, ["a ", "#|é ", "b\n", "c\t"], 80)
        + EDGE_CASE_TEXTS
    )
    result = collect_in_doc_order(
        evaluate_quality(create_dirty_table(spark, texts)), *BASE_COLUMNS, "kept"
    )
    assert [row[:-1] for row in result] == list(map(brute_force.text_statistics, texts))
    assert not any(failed and kept for *_, failed, kept in result)


def test_detects_outliers_per_language_and_source(spark):
    def make_menu_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    # The low-quality documents are synthetic.
    outliers = [
        make_menu_text("a"),
        generate_text("b", 80).upper(),
        generate_text("c", 80).replace(" ", "$$$ "),
    ]
    outliers.append({"text": generate_text("d", 80), "source": None})
    inliers = [generate_text(n, 20 + n * n) for n in range(60)] + [
        {"text": make_menu_text(n), "source": None} for n in range(40)
    ]
    inliers += [{"text": generate_text("copy", 50), "lang": None}] * 40 + [
        {"text": generate_text("lone", 50), "lang": "xx"}
    ]
    kept_flags = collect_in_doc_order(
        evaluate_quality(table(spark, outliers + inliers)), "kept"
    )
    assert kept_flags == [(False,)] * len(outliers) + [(True,)] * len(inliers)


def test_distances_are_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 380], [380, 400]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    vectors = np.vstack([inliers, rng.normal([25, -25], 1, (1000, 2))])
    points = pa.table(
        {"doc_id": range(5000), "group": ["all"] * 5000, "vector": list(vectors)}
    )
    distances = np.ravel(
        collect_in_doc_order(
            compute_robust_distances(spark.createDataFrame(points), 2, 0.75),
            "squared_distance",
        )
    )
    true_distances = np.einsum(
        "ij,jk,ik->i", inliers, np.linalg.inv(covariance), inliers
    )
    assert (
        distances[4000:].min() > chi_square_quantile(0.9999, 2) > distances[:4000].max()
    )
    assert np.corrcoef(distances[:4000], true_distances)[0, 1] > 0.99


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(table(spark, [])).collect() == []
