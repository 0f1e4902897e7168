"""Queries that rank, compare and classify sites by their text."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.learning import (
    examples,
    neighbours,
    predictors,
    relevance,
    tagging,
    topics,
)
from rosterloom.operators.crawl import StoredCrawl, get_crawlable_sites
from rosterloom.primitives.outputs import new_output_path
from rosterloom.primitives.scratch import materialize
from rosterloom.queries.workspace import Workspace
from rosterloom.sources.dataset import Dataset


def rank_sites_for_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 sites for each candidate, ranked by term overlap with their profile."""
    workspace = Workspace(spark, data_dir)
    site_texts_df = materialize(
        workspace.crawl().site_texts(
            get_crawlable_sites(workspace.data.table("roster"))
        )
    )
    return relevance.rank_sites(
        site_texts_df, workspace.data.table("candidate_profiles")
    )


def similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each high-fit site, find the five pending sites with the most similar home pages."""
    sites_df = examples.select_sources_and_candidates(
        *_load_master_and_crawl(Dataset(spark, data_dir))
    )
    return neighbours.nearest_sites(sites_df)


def cluster_research_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into research topics using only their home page text."""
    return topics.cluster_topics(
        examples.home_texts(*_load_master_and_crawl(Dataset(spark, data_dir)))
    )


def predict_high_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a high-fit classifier, and return each site's predicted probability."""
    workspace = Workspace(spark, data_dir, work_dir)
    sites_df = examples.build_high_fit_dataset(*_load_master_and_crawl(workspace.data))
    return predictors.train_high_fit(
        sites_df, new_output_path(workspace.folder, "high_fit_model")
    ).predictions


def predict_report_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a regression model for the 0-100 report score, and return each site's prediction."""
    workspace = Workspace(spark, data_dir, work_dir)
    sites_df = examples.build_score_dataset(
        *_load_master_and_crawl(workspace.data), workspace.data.table("model_calls")
    )
    return predictors.train_report_score(
        sites_df, new_output_path(workspace.folder, "score_model")
    ).predictions


def suggest_area_tags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a research tag model, and return three suggested tags per site."""
    workspace = Workspace(spark, data_dir, work_dir)
    master_df, crawl = _load_master_and_crawl(workspace.data)
    sites_df = examples.home_texts(master_df, crawl)
    tags_df = examples.extract_site_tags(master_df)
    return tagging.train_tags(
        sites_df, tags_df, new_output_path(workspace.folder, "tag_model")
    ).predictions


def _load_master_and_crawl(data: Dataset) -> tuple[DataFrame, StoredCrawl]:
    return data.table("roster"), StoredCrawl(data.table("page_fetches"))
