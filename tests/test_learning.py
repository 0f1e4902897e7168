"""Tests for model persistence, label leakage and neighbour search. Accuracy is checked in ``test_queries``."""

import logging
import random

import pytest
from pyspark.sql import functions as F

from rosterloom.learning import examples, predictors, tagging
from rosterloom.learning.topics import cluster_topics
from rosterloom.operators.crawl import StoredCrawl
from rosterloom.primitives.scratch import materialize
from rosterloom.queries.catalog import QUERIES
from rosterloom.sources.dataset import Dataset
from tests import bounds
from tests.datasets import timestamp_at, write_dataset
from tests.expected import assert_same_rows
from tests.helpers import create_df, collect_rows, measure_shuffle_bytes


@pytest.fixture
def inputs(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    return dataset.table("roster"), StoredCrawl(dataset.table("page_fetches"))


def test_held_out_labels_do_not_leak_into_saved_classifier(tmp_path, inputs):
    sites_df = materialize(examples.build_high_fit_dataset(*inputs))
    flipped_df = sites_df.withColumn(
        "is_high", F.col("is_high") != (F.col("split") == "test")
    )
    original_result = predictors.train_high_fit(sites_df, str(tmp_path / "honest"))
    flipped_result = predictors.train_high_fit(flipped_df, str(tmp_path / "misled"))
    predictions_df = predictors.apply_saved_model(
        str(tmp_path / "misled"), sites_df.select("website", "text")
    )
    expected = dict(collect_rows(original_result.predictions, "website", "probability"))
    assert dict(collect_rows(predictions_df)) == pytest.approx(expected, abs=1e-4)
    assert original_result.quality["area_under_roc"] == pytest.approx(
        1 - flipped_result.quality["area_under_roc"]
    )


def test_reloaded_tag_model_reproduces_suggestions(spark, tmp_path, inputs):
    sites_df = materialize(examples.home_texts(*inputs))
    result = tagging.train_tags(
        sites_df, examples.extract_site_tags(inputs[0]), str(tmp_path)
    )
    suggestions_df = tagging.TagModel.load(spark, str(tmp_path)).suggest(sites_df)
    columns = ("website", "place", "tag")
    assert_same_rows(
        collect_rows(suggestions_df, *columns),
        collect_rows(result.predictions, *columns),
    )
    assert (
        result.quality["test_sites"]
        >= result.quality["hits"]
        > result.quality["baseline_hits"]
    )


def test_topic_clustering_uses_words_shared_by_only_two_sites(spark, tmp_path):
    def build_site_text(group, member):
        return " ".join(
            f"g{group}a{min(member, other)}b{max(member, other)}" for other in range(20)
        )

    fetch_defaults = {"fetched_at": timestamp_at()}
    data_dir = write_dataset(
        tmp_path,
        roster=[{"row_id": n, "website": f"http://{n}"} for n in range(400)],
        page_fetches=[
            fetch_defaults
            | {
                "fetch_id": n,
                "url": f"http://{n}",
                "html": build_site_text(*divmod(n, 20)),
            }
            for n in range(400)
        ],
    )
    topics = collect_rows(QUERIES["cluster_research_topics"](spark, data_dir))
    assert bounds.cluster_research_topics(topics, data_dir) >= 1.6


def test_single_word_tag_cooccurrence_affects_suggestions(spark, tmp_path):
    texts = [" ".join(f"w{n}x{k}" for k in range(100)) for n in range(1, 5)] + ["w4x99"]
    sites_df = create_df(
        spark,
        "website string, site bigint, text string",
        zip("abcde", range(1, 6), texts),
    )
    tags_df = create_df(spark, "website string, tag string", zip("abcd", "ABCD"))
    suggestions_df = tagging.train_tags(sites_df, tags_df, str(tmp_path)).predictions
    assert collect_rows(suggestions_df.filter("place = 1"), "website", "tag") == list(
        zip("abcde", "ABCDD")
    )


@pytest.mark.parametrize(
    "name",
    [
        "similar_sites",
        "cluster_research_topics",
        "predict_high_fit",
        "suggest_area_tags",
    ],
)
def test_queries_handle_sites_with_no_shared_informative_words(spark, tmp_path, name):
    sites = [
        ("Fit Alto", "ML", "one"),
        ("Fit Baixo", "AI", "two"),
        (None, None, "three"),
        (None, "", ""),
    ]
    data_dir = write_dataset(
        tmp_path,
        roster=[
            {"row_id": n, "website": f"http://{n}", "fit": fit, "area": area}
            for n, (fit, area, _) in enumerate(sites, 1)
        ],
        page_fetches=[
            {
                "fetch_id": n,
                "url": f"http://{n}",
                "fetched_at": timestamp_at(),
                "html": html,
            }
            for n, (_, _, html) in enumerate(sites, 1)
        ],
    )
    getattr(bounds, name)(collect_rows(QUERIES[name](spark, data_dir)), data_dir)


def test_tag_vector_shuffle_does_not_scale_with_site_count(spark):
    vectors_df = spark.range(5).selectExpr(
        "nullif(string(id), '0') AS tag",
        "9 - id AS sites",
        "sequence(0, 20000) AS words",
    )
    model = tagging.TagModel(
        vectors_df.selectExpr(
            "*", "transform(words, w -> double(w * sites)) AS weights"
        )
    )

    def measure_suggest_shuffle(num_sites):
        sites_df = spark.range(num_sites).selectExpr("id AS site", "'word' AS text")
        return measure_shuffle_bytes(spark, lambda: model.suggest(sites_df).count())

    assert measure_suggest_shuffle(20_000) < 2 * measure_suggest_shuffle(100)


def test_blockwise_tag_scoring_matches_brute_force_top_k(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tagging, "_LEADING_TAGS", 4)
    monkeypatch.setattr(tagging, "_TAGS_PER_BLOCK", 16)
    rng = random.Random(0)
    site_tokens = [
        [f"t{n % 2}"] * (n % 3) + [f"w{rng.randrange(400)}" for _ in range(n % 7)]
        for n in range(300)
    ]
    site_tags = {(str(n), f"common{n % 2}{k}") for n in range(300) for k in range(3)}
    site_tags |= {(str(n), f"rare{rng.randrange(60)}") for n in range(0, 300, 3)}
    sites = [(str(n), n, " ".join(tokens)) for n, tokens in enumerate(site_tokens)]
    sites = create_df(spark, "website string, site bigint, text string", sites)
    result = tagging.train_tags(
        sites, create_df(spark, "website string, tag string", site_tags), str(tmp_path)
    )

    vocabulary_df = create_df(
        spark, "word string", zip({word for tokens in site_tokens for word in tokens})
    )
    feature_by_word = dict(
        collect_rows(vocabulary_df, "word", tagging._feature_index(F.col("word")))
    )
    vector_rows = tagging.TagModel.load(spark, str(tmp_path)).vectors.collect()
    vectors = {
        row.tag: (row.sites, dict(zip(row.words or (), row.weights or ())))
        for row in vector_rows
    }
    total_sites, global_weights = vectors.pop(None)
    expected = []
    for n, tokens in enumerate(site_tokens):
        site_features = {feature_by_word[word] for word in tokens}
        baseline = (
            sum(global_weights.get(feature, 0) for feature in site_features)
            / total_sites
        )
        ranked_tags = sorted(
            (
                (
                    baseline * num_sites
                    - sum(weights.get(feature, 0) for feature in site_features)
                )
                / (num_sites + 3) ** 0.5,
                -num_sites,
                tag,
            )
            for tag, (num_sites, weights) in vectors.items()
        )
        expected += [
            (str(n), rank, tag) for rank, (_, _, tag) in enumerate(ranked_tags[:3], 1)
        ]
    assert collect_rows(result.predictions, "website", "place", "tag") == sorted(
        expected
    )


def generate_random_text_sites(spark, num_sites, words_per_site, vocab_size):
    """Generate sites with random text, marking every tenth site as a source."""
    rng = random.Random(0)
    texts = (
        " ".join(f"w{word}" for word in rng.sample(range(vocab_size), words_per_site))
        for _ in range(num_sites)
    )
    rows = [(str(n), n, n % 10 == 0, text) for n, text in enumerate(texts)]
    return create_df(
        spark, "website string, site bigint, is_source boolean, text string", rows
    )


def test_topic_clustering_does_not_shuffle_vectors_every_iteration(spark):
    sites_df = generate_random_text_sites(spark, 2000, 100, 300)
    assert (
        measure_shuffle_bytes(spark, lambda: cluster_topics(sites_df).count())
        < 75 * 2000 * 100
    )


def test_topics_are_unchanged_when_most_words_are_too_rare_to_broadcast(
    spark, monkeypatch
):
    sites_df = generate_random_text_sites(spark, 60, 10, 100)
    expected = collect_rows(cluster_topics(sites_df, topics=3))
    monkeypatch.setattr("rosterloom.learning.topics._COMMON_WORDS", 10)
    assert collect_rows(cluster_topics(sites_df, topics=3)) == expected
