"""Tests comparing the named corpus queries with brute-force results on the sample dataset."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterloom.llm import queries, queries_sql
from rosterloom.llm.token_counts import read_pieces
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, collect_in_doc_order, words


def rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(data_dir):
    return [
        row["text"]
        for row in sorted(rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    ]


def test_benchmark_contamination(spark, data_dir, texts):
    def extract_ngrams(text, width):
        return set(
            brute_force.sliding_windows(
                tuple(word.strip(".,").lower() for word in words(text)), width
            )
        )

    items = [row["text"] for row in rows(data_dir, "benchmark")]
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item, width) for item in items))
        for width in (13, 6)
    )
    flags = collect_in_doc_order(
        queries.benchmark_contamination(spark, data_dir), "contaminated"
    )
    assert (True,) in flags
    for text, (flagged,) in zip(texts, flags):
        assert (
            bool(extract_ngrams(text, 13) & long_ngrams)
            <= flagged
            <= bool(extract_ngrams(text, 6) & short_ngrams)
        )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = list(map(brute_force.fingerprint, texts))
    expected = list(
        zip(
            map("{:016x}".format, fingerprints),
            brute_force.label_connected_components(fingerprints, 2),
        )
    )
    assert (
        collect_in_doc_order(
            queries.simhash_groups(spark, data_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_quality_verdicts(spark, data_dir, texts):
    result = queries.quality_verdicts(spark, data_dir)
    assert collect_in_doc_order(result, *result.columns[1:7]) == list(
        map(brute_force.text_statistics, texts)
    )
    verdicts = collect_by_id(result)
    labelled_rows = [
        row
        for row in rows(data_dir, "labels")
        if not verdicts[row["doc_id"]]["base_failed"]
    ]
    retention_rates = [
        np.mean(
            [verdicts[r["doc_id"]]["kept"] for r in labelled_rows if r["quality"] == q]
        )
        for q in (0, 1)
    ]
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.98


def test_template_line_dedup(spark, data_dir, texts):
    doc_frequency = Counter(
        line for text in texts for line in set(text.split("\n")) if words(line)
    )
    result = collect_in_doc_order(
        queries.template_line_dedup(spark, data_dir), "text", "dropped_lines"
    )
    assert all(
        doc_frequency[line] < 10 for text, _ in result for line in text.split("\n")
    )
    dropped_lines = [
        text.split("\n")[line_no]
        for text, (_, line_numbers) in zip(texts, result)
        for line_no in line_numbers
    ]
    assert np.mean([doc_frequency[line] >= 10 for line in dropped_lines]) > 0.95


def test_repeated_byte_dedup(spark, data_dir, texts):
    expected = [
        (size, size - len(remaining), len(spans), brute_force.sha256(remaining))
        for size, spans, remaining in brute_force.without_repeated_bytes(texts, 200)
    ]
    result = queries.repeated_byte_dedup(spark, data_dir)
    assert (
        collect_in_doc_order(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_licence_labels(spark, data_dir, texts):
    result = queries.licence_labels(spark, data_dir)
    assert collect_in_doc_order(result, *result.columns[1:6]) == list(
        map(brute_force.licence_names, texts)
    )
    for base_labels, labels, score in collect_in_doc_order(
        result, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and bool(
            labels
        ) == (0 < score <= 1)


def test_repeated_passage_dedup(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.PASSAGE_DEDUP_SQL).fetchall()
    assert sorted(
        map(tuple, queries.repeated_passage_dedup(spark, data_dir).collect())
    ) == sorted(expected)


def test_source_mix(spark, data_dir, texts):
    result = collect_in_doc_order(
        queries.source_mix(spark, data_dir), "size", "source", "target", "taken"
    )
    assert [size for size, *_ in result] == [len(words(text)) for text in texts]
    assert all(taken <= 2 * size for size, *_, taken in result)
    targets = {source: target for _, source, target, _ in result}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(size for size, *_ in result)
    )
    for source, target in targets.items():
        assert sum(row[3] for row in result if row[1] == source) == pytest.approx(
            target, abs=0.5
        )


def test_language_model_scores(spark, data_dir, texts):
    train_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 != 0 for doc_id in range(len(texts))
    ]
    result = (
        queries.language_model_scores(spark, data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    expected = list(brute_force.compute_unigram_scores(texts, train_mask))
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-9
    )
    assert (~result.held_out).tolist() == train_mask
    assert set(result.train_tokens) == {result.n_tokens[train_mask].sum()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_token_counts(spark, data_dir, texts):
    pieces = set(
        read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )

    def count_greedy_tokens(remaining):
        count = 0
        while size := next(
            (
                size
                for size in range(len(remaining), 0, -1)
                if remaining[:size] in pieces
            ),
            0,
        ):
            remaining, count = remaining[size:], count + 1
        return 1 if remaining else count

    expected = [
        (sum(count_greedy_tokens(f" {word}") for word in words(text)),)
        for text in texts
    ]
    assert (
        collect_in_doc_order(queries.token_counts(spark, data_dir), "n_tokens")
        == expected
    )
