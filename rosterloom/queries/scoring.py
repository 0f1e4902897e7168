"""Queries over prompts, model responses and the model call log."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.operators import call_log
from rosterloom.plans import crawling
from rosterloom.primitives.outputs import write_output
from rosterloom.queries.workspace import Workspace
from rosterloom.sources.dataset import Dataset


def build_prompts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a model request for every pending site and candidate, excluding sites with too little text."""
    workspace = Workspace(spark, data_dir, work_dir)
    return crawling.write_scoring_requests(
        workspace.data.table("roster"),
        workspace.crawl(),
        workspace.profiles(),
        workspace.folder,
    )


def score_with_fallback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each site in the call log, trying models in fallback order, and write its label and report."""
    workspace = Workspace(spark, data_dir, work_dir)
    scorer = workspace.scorer()
    requests_df = scorer.calls.select("website").distinct()
    return write_output(scorer.score(requests_df), workspace.folder, "verdicts")


def parse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the grade from every model response."""
    return call_log.extract_answer_grades(Dataset(spark, data_dir).table("model_calls"))


def parse_report_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every report into its score, strengths, gaps, verdict and label."""
    return call_log.parse_answer_sections(Dataset(spark, data_dir).table("model_calls"))


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed calls as quota errors, which stop a run, or other errors, which trigger a fallback."""
    return call_log.summarize_error_classes(
        Dataset(spark, data_dir).table("model_calls")
    )


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, tokens and latency per model and day."""
    data = Dataset(spark, data_dir)
    return call_log.aggregate_daily_usage(
        data.table("model_calls"), data.table("scoring_models")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between models on the sites both have graded."""
    return call_log.compute_model_agreement(
        Dataset(spark, data_dir).table("model_calls")
    )


def scoring_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scoring run's progress, rate-limit compliance and whether it ended on a quota error."""
    return call_log.audit_runs(Dataset(spark, data_dir).table("model_calls"))
