"""Build labelled datasets from home page text, with train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_graded, is_high_fit, is_pending
from rosterloom.functions.logs import is_successful_call
from rosterloom.functions.reports import extract_report_score
from rosterloom.functions.text import split_area_tags
from rosterloom.operators.call_log import CALL_ORDER
from rosterloom.operators.crawl import StoredCrawl, get_crawlable_sites

# One in every N labelled sites is held out for model evaluation.
HOLDOUT_MODULUS = 5


def home_texts(
    master_df: DataFrame, crawl: StoredCrawl, *aggregates: Column
) -> DataFrame:
    """Return each ``website`` that has a home page, with its ``text`` and lowest row id as ``site``."""
    return crawl.home_texts(
        get_crawlable_sites(master_df, F.min("row_id").alias("site"), *aggregates)
    )


def select_sources_and_candidates(
    master_df: DataFrame, crawl: StoredCrawl
) -> DataFrame:
    """Return home page texts with an ``is_source`` flag.

    The flag is true if the site has a high-fit row, otherwise false if it has a pending row, else null.
    """
    is_source = F.when(F.bool_or(is_high_fit()), True).when(
        F.bool_or(is_pending()), False
    )
    return home_texts(master_df, crawl, is_source.alias("is_source"))


def assign_split(label_id: Column) -> Column:
    """Assign ``train`` or ``test`` by the id of the label's source record; ``unlabelled`` if it is null."""
    is_holdout = label_id % HOLDOUT_MODULUS == 0
    return (
        F.when(is_holdout, "test")
        .when(~is_holdout, "train")
        .otherwise("unlabelled")
        .alias("split")
    )


def build_high_fit_dataset(master_df: DataFrame, crawl: StoredCrawl) -> DataFrame:
    """Return home page texts labelled with ``is_high``: whether the site's first graded row is a high fit."""
    first_graded_row = F.min(
        F.when(is_graded(), F.struct("row_id", is_high_fit().alias("is_high")))
    )
    sites_df = home_texts(master_df, crawl, first_graded_row.alias("graded"))
    return sites_df.select(
        "website", assign_split(F.col("graded.row_id")), "graded.is_high", "text"
    )


def build_score_dataset(
    master_df: DataFrame, crawl: StoredCrawl, calls_df: DataFrame
) -> DataFrame:
    """Return home page texts labelled with the latest non-null report ``score`` for each site."""
    latest_scores_df = (
        calls_df.filter(is_successful_call())
        .withColumn("score", extract_report_score("response"))
        .groupBy("website")
        .agg(
            F.max(
                F.when(F.col("score").isNotNull(), F.struct(*CALL_ORDER, "score"))
            ).alias("call")
        )
    )
    sites_df = home_texts(master_df, crawl).join(latest_scores_df, "website", "left")
    return sites_df.select(
        "website", assign_split(F.col("call.call_id")), "call.score", "text"
    )


def extract_site_tags(master_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``website`` and non-empty research area ``tag``."""
    tags_df = master_df.select(
        "website", F.explode(split_area_tags("area")).alias("tag")
    )
    return tags_df.filter(F.col("tag") != "").distinct()
