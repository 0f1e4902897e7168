"""Rank sites for each candidate profile with Okapi BM25."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.text import words
from rosterloom.primitives.keyed import lookup_join, top_n_per_key
from rosterloom.primitives.scratch import materialize, materialize_with_aggregate

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1 = 1.2
B = 0.75


def rank_sites(
    site_texts: DataFrame, profiles: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top sites per profile by BM25 score, using the profile text to query site ``content``."""
    query_terms = profiles.select(
        "profile_id", F.explode(F.array_distinct(words("profile_text"))).alias("word")
    )
    # Tokens that appear in no profile are counted under a null word, which also ensures every document
    # has a row. A single pass over the texts then yields both term frequencies and document lengths.
    query_vocabulary = materialize(
        query_terms.select("word", F.col("word").alias("token")).distinct()
    )
    tokens = site_texts.dropna(subset="content").select(
        "website", F.explode_outer(words("content")).alias("token")
    )
    term_counts = lookup_join(tokens, query_vocabulary, "token").groupBy(
        "website", "word"
    )
    term_counts, (doc_count, token_count) = materialize_with_aggregate(
        term_counts.agg(F.count("token").alias("count")),
        F.struct(F.count_distinct("website"), F.sum("count")),
    )
    avg_doc_length = token_count / doc_count if token_count else 1.0
    doc_length = F.sum("count").over(Window.partitionBy("website"))
    matches = term_counts.withColumn("length", doc_length).dropna(subset="word")
    doc_freq, term_freq = F.count("*"), F.col("count")
    idf_df = term_counts.groupBy("word").agg(
        F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    length_norm = K1 * (1 - B + B * F.col("length") / F.lit(avg_doc_length))
    term_score = F.col("rarity") * (K1 + 1) * term_freq / (term_freq + length_norm)
    scores = (
        lookup_join(matches, query_terms.join(idf_df, "word"), "word", "inner")
        .groupBy("profile_id", "website")
        .agg(F.sum(term_score).alias("score"))
    )
    # Round the scores so that floating-point summation order cannot break ties.
    top_sites = top_n_per_key(
        scores, ["profile_id"], [F.round("score", 6).desc(), "website"], top_n
    )
    return top_sites.select("profile_id", "place", "website", "score")
