"""Tests that results are unchanged when shuffle output is lost mid-run, simulating executor loss."""

import random
from contextlib import contextmanager
from threading import Timer
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rosterloom.llm import queries

JOBS = [
    corpus_pipeline.run,
    queries.repeated_byte_dedup,
    queries.repeated_passage_dedup,
    queries.licence_labels,
    queries.language_model_scores,
]


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all map output once during each Parquet write, at a random time in its first 0.5 seconds."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    original_write = DataFrameWriter.parquet
    rng = random.Random(0)
    affected_paths = []

    def drop_map_outputs(path):
        tracker.removeOutputsOnHost(
            spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
        )
        affected_paths.append(path)

    def write_with_shuffle_loss(writer, path, **options):
        timer = Timer(rng.uniform(0.05, 0.5), drop_map_outputs, [path])
        timer.start()
        try:
            original_write(writer, path, **options)
        finally:
            timer.cancel()
            timer.join()

    with patch.object(DataFrameWriter, "parquet", write_with_shuffle_loss):
        yield affected_paths


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, job):
    with losing_shuffle_output(spark) as affected_paths:
        recovered_rows = collect_sorted_rows(job(spark, data_dir))
    assert affected_paths and recovered_rows
    for actual, expected in zip(
        recovered_rows, collect_sorted_rows(job(spark, data_dir)), strict=True
    ):
        assert actual == tuple(
            pytest.approx(value) if type(value) is float else value
            for value in expected
        )
