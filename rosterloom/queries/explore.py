"""Dashboard queries for every saved filter selection, and shortlists based on the grades."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.operators import facets, selections, shortlists
from rosterloom.operators.selections import Selection
from rosterloom.sources.dataset import Dataset


def explore_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the professors that match each selection's label, area and institution filters."""
    return selections.list_selected_rows(*_load_master_and_selections(spark, data_dir))


def explore_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selection's row count, high-fit count and percentage analysed."""
    return selections.compute_selection_metrics(
        *_load_master_and_selections(spark, data_dir)
    )


def explore_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report for the professor chosen in each selection."""
    return selections.get_selection_detail(
        *_load_master_and_selections(spark, data_dir)
    )


def name_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the professor names available in each selection's detail view."""
    return selections.list_name_options(*_load_master_and_selections(spark, data_dir))


def label_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label filter's options in display order, with counts."""
    return facets.label_options(Dataset(spark, data_dir).table("roster"))


def area_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the area filter's options in sorted order, with counts."""
    return facets.area_options(Dataset(spark, data_dir).table("roster"))


def university_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the institution filter's options in sorted order, with counts."""
    return facets.university_options(Dataset(spark, data_dir).table("roster"))


def fit_by_university_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard counts as a cube over institution and tag."""
    return facets.build_fit_cube(Dataset(spark, data_dir).table("roster"))


def top_matches_per_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten professors by fit at each institution."""
    return shortlists.rank_top_matches(Dataset(spark, data_dir).table("roster"))


def outreach_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated email addresses of high-fit professors."""
    return shortlists.extract_contacts(Dataset(spark, data_dir).table("roster"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose stored grade contradicts the conclusion of their report."""
    return shortlists.find_label_conflicts(Dataset(spark, data_dir).table("roster"))


def _load_master_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Selection]]:
    data = Dataset(spark, data_dir)
    master_df = data.master()
    return master_df, [
        Selection(*row) for row in data.table("filter_selections").collect()
    ]
