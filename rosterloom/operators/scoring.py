"""Build prompts from site texts and convert model responses into labels and reports."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.labels import ERROR_LABEL, NO_CONTENT_LABEL, resolve_grade
from rosterloom.functions.logs import is_successful_call, is_other_error, is_quota_error
from rosterloom.functions.text import null_to_empty
from rosterloom.operators.call_log import CALL_ORDER
from rosterloom.primitives.keyed import last_per_key, bloom_prefilter

MIN_CONTENT_CHARS = 50
PROMPT_CONTENT_CHARS = 8_000
# The Bloom filter broadcast to every executor uses 8 bytes per website, up to this many websites.
MAX_BROADCAST_SITES = 1_000_000

# Reports stored for ungraded rows. The error cause is appended to the last two.
FETCH_FAILED_REPORT = "Erro ao acessar site"
TOO_SHORT_REPORT = "Conteúdo insuficiente para análise."
ERROR_REPORT_PREFIX = "Erro na análise: "
ALL_FAILED_REPORT_PREFIX = "Erro na análise (Todos modelos falharam): "


@dataclass(frozen=True)
class Profile:
    """A candidate's profile and the prompt template that wraps a site's text."""

    profile_id: int = 0
    role_text: str | None = None
    profile_text: str | None = None
    instructions: str | None = None

    def prompt(
        self, content: str = "content", max_chars: int = PROMPT_CONTENT_CHARS
    ) -> Column:
        """Concatenate the role, profile, content (truncated to ``max_chars``) and instructions."""
        prefix = f"{self.role_text or ''}\n\n{self.profile_text or ''}\n\n"
        suffix = f"\n\n{self.instructions or ''}"
        return F.concat(
            F.lit(prefix), F.substring(content, 1, max_chars), F.lit(suffix)
        )


class Scorer(Protocol):
    """Interface for scoring prompts in an enrichment run."""

    def paid_verdicts(self, sites: DataFrame) -> DataFrame | None:
        """Return ``get_answered_verdicts`` for this scorer's earlier runs, if it keeps its own call log."""

    def score(self, requests: DataFrame, stop_at_quota: bool = False) -> DataFrame:
        """Return ``resolve_fallback_verdicts`` for requests with a ``website``, ``prompt`` and ``position``.

        With ``stop_at_quota``, requests after the first quota error may be omitted.
        """


@dataclass(frozen=True)
class RecordedScorer:
    """Scorer that replays responses from a log of earlier model calls."""

    calls: DataFrame
    models: DataFrame

    def paid_verdicts(self, sites: DataFrame) -> None:
        return None

    def score(self, requests: DataFrame, stop_at_quota: bool = False) -> DataFrame:
        verdicts = resolve_fallback_verdicts(
            prefilter_by_website(self.calls, requests), self.models
        )
        return verdicts.join(requests.select("website"), "website", "left_semi")


def prefilter_by_website(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter rows at scan time to the websites in ``sites``, allowing false positives."""
    return bloom_prefilter(df, sites, "website", MAX_BROADCAST_SITES)


def has_enough_content() -> Column:
    """Return whether a site's text is long enough for a model call, or null if it has no text."""
    return F.length("content") >= MIN_CONTENT_CHARS


def build_prompts(site_texts: DataFrame, profiles: list[Profile]) -> DataFrame:
    """Return one row per profile and site with text, holding the prompt or the reason it is skipped."""
    is_ready = has_enough_content()
    prompt_structs = (
        F.struct(F.lit(p.profile_id), F.when(is_ready, p.prompt())) for p in profiles
    )
    prompts = F.array(*prompt_structs).cast(
        "array<struct<profile_id: bigint, prompt: string>>"
    )
    return (
        site_texts.filter(F.col("content").isNotNull())
        .select(
            "website",
            F.when(is_ready, "ready").otherwise("too_short").alias("status"),
            (F.length("content") > PROMPT_CONTENT_CHARS).alias("truncated"),
            F.inline(prompts),
        )
        .select("profile_id", "website", "status", "prompt", "truncated")
    )


def get_skipped_verdicts(site_texts: DataFrame) -> DataFrame:
    """Return the status, label and report of the sites that are not sent to a model."""
    verdict = F.when(
        F.col("content").isNull(),
        _verdict_struct("fetch_failed", ERROR_LABEL, FETCH_FAILED_REPORT),
    ).otherwise(_verdict_struct("too_short", NO_CONTENT_LABEL, TOO_SHORT_REPORT))
    skipped = site_texts.filter(F.col("content").isNull() | ~has_enough_content())
    return skipped.withColumn("verdict", verdict).select("website", "verdict.*")


def get_latest_answers(calls: DataFrame) -> DataFrame:
    """Return ``called_at``, ``call_id`` and ``response`` of each website's latest successful call to any model."""
    answers = calls.filter(is_successful_call()).select(
        "website", *CALL_ORDER, "response"
    )
    return last_per_key(answers, ["website"], CALL_ORDER)


def get_answered_verdicts(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """Return verdicts for sites with an answer newer than their ``saved_at``, or any answer if it is null."""
    answered = sites.join(get_latest_answers(calls), "website").filter(
        "saved_at IS NULL OR saved_at < called_at"
    )
    verdict = _verdict_struct("ok", resolve_grade("response"), F.col("response"))
    return answered.withColumn("verdict", verdict).select("website", "verdict.*")


def resolve_fallback_verdicts(calls: DataFrame, models: DataFrame) -> DataFrame:
    """Resolve each website's verdict from the latest call to each model, in fallback order.

    Only non-quota errors fall through to the next model. The status is ``ok``, ``error`` for an
    unreadable response, ``deferred`` for a quota error, or ``all_failed``.
    """
    latest_calls = last_per_key(
        calls.select(
            "website",
            "model_name",
            *CALL_ORDER,
            "finish_reason",
            "response",
            "error_text",
        ),
        ["website", "model_name"],
        CALL_ORDER,
    ).join(models, "model_name")
    # Each window partition has at most one row per configured model.
    fallback_window = Window.partitionBy("website").orderBy(
        "fallback_rank", "model_name"
    )
    preceding_window = fallback_window.rowsBetween(Window.unboundedPreceding, -1)
    is_terminal = ~is_other_error()
    is_last = F.lead("model_name").over(fallback_window).isNull()
    is_final_attempt = (F.count_if(is_terminal).over(preceding_window) == 0) & (
        is_terminal | is_last
    )
    all_failed_report = F.concat(F.lit(ALL_FAILED_REPORT_PREFIX), "error_text")
    error_report = F.concat(F.lit(ERROR_REPORT_PREFIX), null_to_empty("finish_reason"))
    verdict = (
        F.when(
            is_successful_call(),
            _verdict_struct("ok", resolve_grade("response"), F.col("response")),
        )
        .when(is_quota_error(), _verdict_struct("deferred", None, None))
        .when(
            F.col("error_text").isNotNull(),
            _verdict_struct("all_failed", ERROR_LABEL, all_failed_report),
        )
        .otherwise(_verdict_struct("error", ERROR_LABEL, error_report))
    )
    return (
        latest_calls.withColumns(
            {
                "attempts": F.row_number().over(fallback_window),
                "decides": is_final_attempt,
            }
        )
        .filter("decides")
        .withColumn("verdict", verdict)
        .select("website", "model_name", "attempts", "verdict.*")
    )


def _verdict_struct(
    status: str, fit: Column | str | None, report: Column | str | None
) -> Column:
    fields = {"status": status, "fit": fit, "justificativa": report}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )
