"""Pipeline that turns raw documents into a training data mix.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory.
All stages but the last return the retained documents with the input columns, whatever their names.
Nulls, long texts, missing or duplicate ids and empty tables are handled as described in
``rosterloom/llm/corpus.py``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.corpus import WORD, exclude_documents
from rosterloom.llm.decontamination import find_overlaps
from rosterloom.llm.line_templates import TemplateRules, drop_template_lines
from rosterloom.llm.mixing import cycling_weights, mix_sources
from rosterloom.llm.quality import evaluate_quality
from rosterloom.llm.queries import SOURCE_WEIGHTS, read_table
from rosterloom.llm.simhash import find_near_duplicate_groups
from rosterloom.primitives.keyed import expand_struct_once
from rosterloom.primitives.scratch import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return exclude_documents(docs, evaluate_quality(docs).filter(~F.col("kept")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left with no words as a result.

    The first document matching a template keeps its line; otherwise a heavily duplicated text would
    lose every copy. A document with no removed lines is unchanged, even if its text is null.
    """
    cleaned_df = drop_template_lines(
        docs, TemplateRules(keep_first=True), F.struct("*").alias("row")
    )
    is_unchanged = F.size("dropped_lines") == 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD))
    return retained_df.select(
        expand_struct_once(F.when(is_unchanged, F.col("row")).otherwise(updated_row))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Texts with no words form one group."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).filter("doc_id > component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the dataset's benchmark. Null and empty texts are retained."""
    return exclude_documents(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sharded word blocks for training, each with the ``doc_ids`` of its source documents."""
    return mix_sources(docs, cycling_weights(*SOURCE_WEIGHTS)).blocks()


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir))
    return docs
