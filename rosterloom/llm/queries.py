"""Queries that run the corpus operators with production settings on a dataset's ``documents`` table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.llm.decontamination import flag_contaminated
from rosterloom.llm.language_model import fit_language_model
from rosterloom.llm.licences import scan_licences
from rosterloom.llm.line_templates import drop_template_lines
from rosterloom.llm.mixing import cycling_weights, mix_sources
from rosterloom.llm.quality import evaluate_quality
from rosterloom.llm.simhash import find_near_duplicate_groups
from rosterloom.llm.substring_dedup import remove_repeated_passages
from rosterloom.llm.suffix_dedup import remove_repeated_bytes
from rosterloom.llm.token_counts import count_tokens, read_pieces

SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one Parquet table of a dataset with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap an item in the ``benchmark`` table, and locate the overlap."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, data_dir))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned = drop_template_lines(read_table(spark, data_dir))
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select(
        "doc_id", "n_lines", n_dropped, "dropped_lines", "templates", "text"
    )


def repeated_byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return the bytes removed per document and a digest of the rest."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, licence labels and best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match["base"])
    return scan_licences(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return the words removed and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return mix_sources(
        read_table(spark, data_dir), cycling_weights(*SOURCE_WEIGHTS)
    ).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    model = fit_language_model(read_table(spark, data_dir), is_training)
    return model.scores().select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the subword tokens in each document, by default using the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary_path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return count_tokens(read_table(spark, data_dir), read_pieces(vocabulary_path))
