"""Tests for live-scorer enrichment: fallback, rate limits, quota stops and restarts. Sites are synthetic."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from rosterloom.errors import MissingMasterError, RosterError
from rosterloom.operators.crawl import StoredCrawl
from rosterloom.operators.scoring import Profile, RecordedScorer, build_prompts
from rosterloom.plans import maintenance
from rosterloom.plans.enrichment import Enrichment
from rosterloom.sources.keyed_table import Master
from rosterloom.sources.model_service import LiveScorer
from tests.datasets import timestamp_at
from tests.fakes import FakeModel
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    count_jobs,
    create_df,
    collect_rows,
    settings,
    measure_shuffle_bytes,
    create_table_df,
)


class EnrichmentHarness:
    """Set up a master table with one row per entry in ``sites``. Every site except ``x`` has a stored page."""

    def __init__(self, spark, folder, sites):
        self.spark, self.folder = spark, folder
        pages = [
            {
                "fetch_id": n,
                "url": f"http://{site}",
                "fetched_at": timestamp_at(),
                "html": "words " * 20,
            }
            for n, site in enumerate(set(sites) - {"x"})
        ]
        self.crawl = StoredCrawl(create_table_df(spark, "page_fetches", pages))
        self.master = Master(spark, str(folder / "master"))
        rows = [(n, f"http://{site}") for n, site in enumerate(sites)]
        self.master.replace(create_df(spark, "row_id bigint, website string", rows))

    def enrichment(self, failures=(), wave_rows=None, **scorer_kwargs):
        self.model = FakeModel(self.folder / "journal", dict(failures))
        models_df = create_df(
            self.spark, "model_name string, fallback_rank int", [("m2", 2), ("m1", 1)]
        )
        scorer = LiveScorer(
            self.model,
            models_df,
            str(self.folder / "calls"),
            **{"pause_seconds": 0, **scorer_kwargs},
        )
        return Enrichment(self.crawl, scorer, wave_rows=wave_rows)

    def labels(self):
        return [fit for _, fit in collect_rows(self.master.read(), "row_id", "fit")]


def collect_statuses(result_df):
    return [status for _, status in collect_rows(result_df, "row_id", "status")]


def test_models_are_tried_in_fallback_order_and_each_call_is_logged_once(
    spark, tmp_path
):
    harness = EnrichmentHarness(spark, tmp_path, "abcdxa")
    pipeline = harness.enrichment(
        {"b m1": "busy", "c m1": "busy", "c m2": "gone", "d m1": None}
    )
    result_df = pipeline.run(harness.master)
    assert collect_statuses(result_df) == [
        "ok",
        "ok",
        "all_failed",
        "error",
        "fetch_failed",
        "ok",
    ]
    assert collect_rows(harness.master.read(), "row_id", "fit", "justificativa") == [
        (0, "Fit Alto", "a: Fit Alto"),
        (1, "Fit Alto", "b: Fit Alto"),
        (2, "Erro", "Erro na análise (Todos modelos falharam): gone"),
        (3, "Erro", "Erro na análise: SAFETY"),
        (4, "Erro", "Erro ao acessar site"),
        (5, "Fit Alto", "a: Fit Alto"),
    ]
    assert harness.model.requests() == ["a m1", "b m1", "b m2", "c m1", "c m2", "d m1"]
    logged_calls = collect_rows(
        pipeline.scorer.log.read(), "call_id", "website", "model_name"
    )
    assert [
        f"{website[-1]} {model}" for _, website, model in logged_calls
    ] == harness.model.requests()


@pytest.mark.parametrize("wave_rows", [1, 100])
def test_quota_error_stops_run_and_next_run_resumes(spark, tmp_path, wave_rows):
    harness = EnrichmentHarness(spark, tmp_path, "axbacx")
    failures = {"b m1": "busy", "b m2": "Daily QUOTA used up"}
    result_df = harness.enrichment(failures, wave_rows=wave_rows).run(
        harness.master, stop_at_quota=True
    )
    assert collect_statuses(result_df) == [
        "ok",
        "fetch_failed",
        "quota_stop",
        *["not_reached"] * 3,
    ]
    assert harness.labels() == ["Fit Alto", "Erro", None, None, None, None]
    assert harness.model.requests() == ["a m1", "b m1", "b m2"]
    harness.enrichment().run(harness.master, stop_at_quota=True)
    assert harness.labels() == [
        "Fit Alto",
        "Erro",
        "Fit Alto",
        "Fit Alto",
        "Fit Alto",
        "Erro",
    ]


def test_interrupted_resume_keeps_progress_and_does_not_rescore(
    spark, tmp_path, monkeypatch
):
    harness = EnrichmentHarness(spark, tmp_path, "abcd")
    saved_results = [
        {"result_id": 1, "row_id": 0, "saved_at": timestamp_at(), "fit": "Fit Baixo"},
        {
            "result_id": 2,
            "row_id": 1,
            "saved_at": timestamp_at(days=99_999),
            "fit": "Erro",
        },
    ]
    saved_results = create_table_df(spark, "saved_results", saved_results)
    interrupted_pipeline = harness.enrichment(wave_rows=1)
    original_score = interrupted_pipeline.scorer.score

    def interrupt_before_last_site(requests_df, stop_at_quota):
        if requests_df.first().website == "http://d":
            raise KeyboardInterrupt
        return original_score(requests_df, stop_at_quota)

    monkeypatch.setattr(
        interrupted_pipeline.scorer, "score", interrupt_before_last_site
    )
    with pytest.raises(KeyboardInterrupt):
        interrupted_pipeline.resume(harness.master, saved_results)
    assert harness.labels() == ["Fit Baixo", "Fit Alto", "Fit Alto", None]
    harness.enrichment().resume(harness.master, saved_results)
    assert harness.labels() == ["Fit Baixo", "Fit Alto", "Fit Alto", "Fit Alto"]
    assert harness.model.requests() == ["b m1", "c m1", "d m1"]


def test_logged_responses_are_reused_after_worker_crash_but_not_after_reset(
    spark, tmp_path
):
    sites = [f"s{n}" for n in range(25)]
    harness = EnrichmentHarness(spark, tmp_path, sites)
    crashing_pipeline = harness.enrichment({"s19 m1": FakeModel.CRASH})
    with pytest.raises((Py4JJavaError, PySparkException)):
        crashing_pipeline.run(harness.master)
    assert crashing_pipeline.scorer.log.read().count() == 19
    harness.enrichment().run(harness.master)
    assert harness.labels() == ["Fit Alto"] * 25
    assert harness.model.requests() == [
        f"{site} m1" for site in sites[:20] + sites[19:]
    ]
    maintenance.reset(harness.master, str(tmp_path / "backup"))
    harness.enrichment().run(harness.master)
    assert len(harness.model.requests()) == 26 + 25


def test_quota_error_stops_all_partitions_and_successful_calls_are_not_repeated(
    spark, tmp_path
):
    sites = [f"s{n}" for n in range(200)]
    harness = EnrichmentHarness(spark, tmp_path, sites)
    harness.enrichment({"s3 m1": "429"}, lanes=4, pause_seconds=0.1).run(
        harness.master, stop_at_quota=True
    )
    assert harness.labels() == ["Fit Alto"] * 3 + [None] * 197
    assert len(harness.model.requests()) < 100
    harness.enrichment(lanes=4).run(harness.master, stop_at_quota=True)
    assert harness.labels() == ["Fit Alto"] * 200
    assert sorted(harness.model.requests()) == sorted(
        f"{site} m1" for site in [*sites, "s3"]
    )


def test_quota_error_defers_only_affected_site_by_default(spark, tmp_path):
    harness = EnrichmentHarness(spark, tmp_path, "abc")
    assert collect_statuses(
        harness.enrichment({"b m1": "429"}).run(harness.master)
    ) == ["ok", "deferred", "ok"]


def test_job_count_is_independent_of_site_count(spark, tmp_path):
    def count_enrichment_jobs(num_sites):
        harness = EnrichmentHarness(
            spark, tmp_path / str(num_sites), [f"s{n}" for n in range(num_sites)]
        )
        with settings(spark, CLUSTER_LIKE_CONF):
            return count_jobs(spark, lambda: harness.enrichment().run(harness.master))

    # Adaptive query execution can add or remove a job or two depending on stage timing and size.
    assert count_enrichment_jobs(1000) == pytest.approx(
        count_enrichment_jobs(10), abs=3
    )


def test_batch_shuffles_only_matching_log_rows(spark, tmp_path):
    rng = random.Random(0)
    urls = [
        "http://a",
        "http://b",
        *(f"http://{rng.randbytes(100).hex()}" for _ in range(5000)),
    ]
    page_defaults = {"fetched_at": timestamp_at(), "html": "words " * 20}
    pages = [page_defaults | {"fetch_id": n, "url": url} for n, url in enumerate(urls)]
    call_defaults = {
        "model_name": "m",
        "called_at": timestamp_at(),
        "response": "Fit Alto",
    }
    calls = [
        call_defaults | {"call_id": n, "website": url} for n, url in enumerate(urls)
    ]
    models_df = create_df(spark, "model_name string, fallback_rank int", [("m", 1)])
    scorer = RecordedScorer(create_table_df(spark, "model_calls", calls), models_df)
    pipeline = Enrichment(
        StoredCrawl(create_table_df(spark, "page_fetches", pages)), scorer, wave_rows=2
    )
    harness = EnrichmentHarness(spark, tmp_path, "axba")
    assert (
        measure_shuffle_bytes(spark, lambda: pipeline.run(harness.master))
        < sum(map(len, urls)) / 4
    )
    assert harness.labels() == ["Fit Alto", "Erro", "Fit Alto", "Fit Alto"]


def test_rate_limit_is_shared_across_partitions(spark, tmp_path):
    harness = EnrichmentHarness(spark, tmp_path, "abcdef")
    harness.enrichment(pause_seconds=0.4, lanes=2).run(harness.master)
    start_times = sorted(float(entry[0]) for entry in harness.model.entries())
    assert len(start_times) == 6
    assert all(
        third - first >= 0.8 for first, third in zip(start_times, start_times[2:])
    )


def test_large_batch_is_partitioned_evenly_across_cores_by_default(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    models_df = create_df(spark, "model_name string, fallback_rank int", [("m", 1)])
    scorer = LiveScorer(
        lambda *_: str(TaskContext.get().partitionId()), models_df, str(tmp_path), 0
    )
    scorer.score(
        spark.range(20 * num_cores).selectExpr(
            "id AS position", "string(id) website", "'' prompt"
        )
    )
    partition_counts = collect_rows(scorer.log.read().groupBy("response").count())
    assert dict(partition_counts) == {
        str(partition_id): 20 for partition_id in range(num_cores)
    }


def test_malformed_model_responses_do_not_fail_run(spark, tmp_path):
    responses = {"a": "Fit Alto \ud83d", "b": {"not": "text"}, "c": (None, 7)}
    responses |= {"d": ("Fit Alto", "STOP", "n/a", 1 << 31)}
    models_df = create_df(spark, "model_name string, fallback_rank int", [("m", 1)])
    scorer = LiveScorer(
        lambda _, prompt: responses[prompt], models_df, str(tmp_path), pause_seconds=0
    )
    requests_df = create_df(
        spark,
        "position int, website string, prompt string",
        zip(range(4), "abcd", "abcd"),
    )
    assert collect_rows(scorer.score(requests_df), "website", "justificativa") == [
        ("a", "Fit Alto ?"),
        ("b", "Erro na análise: unreadable dict"),
        ("c", "Erro na análise: 7"),
        ("d", "Fit Alto"),
    ]


def test_pipeline_requires_scorer_and_master_table(spark, tmp_path):
    harness = EnrichmentHarness(spark, tmp_path, "a")
    with pytest.raises(RosterError, match="scorer"):
        Enrichment(harness.crawl, None)
    with pytest.raises(MissingMasterError):
        harness.enrichment().run(Master(spark, str(tmp_path / "nothing")))


def test_build_prompts_at_content_length_boundaries(spark):
    lengths = (49, 50, 8000, 8001)
    texts_df = create_df(
        spark,
        "website int, content string",
        [(0, None), *((n, "🔬" * n) for n in lengths)],
    )
    prompts_df = build_prompts(texts_df, [Profile(1, "100% {role}", None, "%s")])
    assert collect_rows(prompts_df, "website", "status", "prompt", "truncated") == [
        (49, "too_short", None, False),
        *(
            (n, "ready", f"100% {{role}}\n\n\n\n{'🔬' * min(n, 8000)}\n\n%s", n > 8000)
            for n in lengths[1:]
        ),
    ]
