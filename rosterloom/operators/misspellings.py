"""Find all name pairs within edit distance 2 at the same institution, without a cross join.

Two such names share a deletion variant: a string obtained by deleting at most two characters from
each. Using the variants as join keys misses no pair, and only near-identical names become
candidates, however common a first or last name is.

The number of variants is quadratic in name length, so unusually long names are first blocked by
segment: two edits leave one of a name's three segments intact, shifted by at most two positions.
Names in small blocks are compared directly, while oversized blocks fall back to deletion variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.operators.duplicates import with_normalized_names
from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.scratch import materialize
from rosterloom.primitives.settings import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
# Longer than any real name.
LONG_NAME_CHARS = 96
MAX_NAMES_PER_SEGMENT = 16


def find_similar_names(master: DataFrame) -> DataFrame:
    """Return each pair of distinct names at edit distance 1 or 2, with their row counts."""
    grouped = with_normalized_names(master).groupBy("university", "name")
    # Materialize before dropping nulls so that names are normalized only once.
    names = materialize(
        grouped.agg(F.min("row_id").alias("id"), F.count("*").alias("rows"))
    ).dropna()
    pairs = _generate_candidate_pairs(names)
    for side in "ab":
        pairs = lookup_join(
            pairs, names.toDF(*(f"{c}_{side}" for c in names.columns)), f"id_{side}"
        )
    distance = F.levenshtein("name_a", "name_b", MAX_EDIT_DISTANCE)
    name_structs = (
        F.struct(F.col(f"name_{s}").alias("name"), F.col(f"rows_{s}").alias("rows"))
        for s in "ab"
    )
    sorted_pair = F.sort_array(F.array(*name_structs))
    return pairs.filter(
        (F.col("university_a") == F.col("university_b")) & (distance > 0)
    ).select(
        F.col("university_a").alias("university"),
        sorted_pair[0]["name"].alias("name_a"),
        sorted_pair[1]["name"].alias("name_b"),
        distance.alias("distance"),
        sorted_pair[0]["rows"].alias("rows_a"),
        sorted_pair[1]["rows"].alias("rows_b"),
    )


def _generate_candidate_pairs(names: DataFrame) -> DataFrame:
    """Return the id pairs of names that share a signature. Only a hash and an id are shuffled per variant."""
    long_names = names.filter(F.length("name") >= LONG_NAME_CHARS)
    segments = _hash_signatures(_generate_segments(long_names))
    segments = materialize(
        lookup_join(segments, segments.groupBy("signature").count(), "signature")
    )
    is_hot_key = F.col("count") > MAX_NAMES_PER_SEGMENT
    is_short = F.length("name") < LONG_NAME_CHARS + MAX_EDIT_DISTANCE
    hot_key_names = long_names.filter(~is_short).join(
        segments.filter(is_hot_key), "id", "left_semi"
    )
    # Each name explodes into hundreds of variants, so partitions sized by input bytes would be far too large.
    num_partitions = get_shuffle_partitions(names.sparkSession)
    repartitioned = (
        names.filter(is_short)
        .unionByName(hot_key_names)
        .repartition(num_partitions, "id")
    )
    signatures = _hash_signatures(
        _generate_deletion_variants(repartitioned)
    ).unionByName(segments.filter(~is_hot_key).drop("count"))
    # Force a sort-merge join: the planner cannot estimate the number of variants and would broadcast them.
    right = signatures.toDF("signature", "id_b").hint("merge")
    matches = signatures.toDF("signature", "id_a").join(right, "signature")
    return matches.filter(F.col("id_a") < F.col("id_b")).drop("signature").distinct()


def _hash_signatures(variants: DataFrame) -> DataFrame:
    """Hash and deduplicate each name's variants or segments. Repetitive names produce many duplicates."""
    return variants.select(
        F.xxhash64("university", "form").alias("signature"), "id"
    ).distinct()


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Delete the characters at every pair of positions in each name. A position past the end is a no-op."""
    end = F.length("name") + 1

    def delete_char(text: Column | str, position: str) -> Column:
        return F.overlay(text, F.lit(""), position, 1)

    return (
        names.withColumn("first", F.explode(F.sequence(F.lit(1), end)))
        .withColumn(
            "second", F.explode(F.sequence(F.least(F.col("first") + 1, end), end))
        )
        .select(
            *names.columns,
            delete_char(delete_char("name", "second"), "first").alias("form"),
        )
    )


def _generate_segments(names: DataFrame) -> DataFrame:
    """Generate every substring that could be one of the three segments of an equally long or shorter match."""
    length = F.length("name")
    width = F.floor(F.col("partner_length") / 3).cast("int")
    segment = F.substr("name", F.col("third") * width + F.col("shift") + 1, width)
    return (
        names.withColumn(
            "partner_length", F.explode(F.sequence(length - MAX_EDIT_DISTANCE, length))
        )
        .withColumn("third", F.explode(F.lit([0, 1, 2])))
        .withColumn("shift", F.explode(F.sequence(-F.col("third"), "third")))
        .select(
            *names.columns,
            F.concat_ws(":", "partner_length", "third", segment).alias("form"),
        )
    )
