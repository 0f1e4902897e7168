"""Cluster home page vectors into research topics with spherical k-means, labelled by their top words.

Centroids are stored as a table with one row per word, so the vocabulary is not truncated and they are
never collected to the driver. The vectors stay partitioned by site, and each iteration shuffles only
their entries for rare words.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.learning.vectors import compute_tfidf_weights
from rosterloom.primitives.keyed import lookup_join, top_n_per_key
from rosterloom.primitives.scratch import materialize, materialize_with_aggregate

TOP_WORDS = 5
# Stop when the total cosine similarity of sites to their centroids improves by less than this fraction.
_TOLERANCE = 0.01
# Number of most common words whose centroid rows are broadcast. The rest use a regular lookup join.
_COMMON_WORDS = 1 << 16
_SITES_PER_PARTITION = 25_000


def cluster_topics(sites: DataFrame, topics: int = 20, seed: int = 1) -> DataFrame:
    """Return each website's ``topic`` and that topic's ``top_words``, omitting sites with zero vectors."""
    sites, site_count = materialize_with_aggregate(
        sites.withColumn("draw", F.xxhash64("text", F.lit(seed))), F.count("*")
    )
    vectors = _build_partitioned_vectors(sites, site_count).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        assignments = _run_k_means(vectors, topics)
        topic_labels = materialize(
            _top_words_per_topic(_join_topics(vectors, assignments))
        )
    finally:
        vectors.unpersist()
    # Safe to broadcast: there is only one row per topic.
    labelled_assignments = assignments.join(F.broadcast(topic_labels), "topic")
    return sites.join(labelled_assignments, "site").select(
        "website", "topic", "top_words"
    )


def _build_partitioned_vectors(sites: DataFrame, site_count: int) -> DataFrame:
    """Return TF-IDF weights partitioned by site, with the site's ``draw`` hash and a ``common`` word flag."""
    weights = materialize(compute_tfidf_weights(sites, site_count))
    common_words = (
        weights.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(_COMMON_WORDS)
    )
    num_partitions = max(
        sites.sparkSession.sparkContext.defaultParallelism,
        site_count // _SITES_PER_PARTITION,
    )
    return (
        weights.repartition(num_partitions, "site")
        .join(sites.select("site", "draw").hint("shuffle_hash"), "site")
        .join(F.broadcast(materialize(common_words)), "word", "left")
        .select(
            "site", "word", "weight", "draw", F.col("count").isNotNull().alias("common")
        )
    )


def _join_topics(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each site's ``topic``, using a shuffle hash join to avoid sorting the vectors."""
    return vectors.join(assignments.hint("shuffle_hash"), "site")


def _top_words_per_topic(assigned_vectors: DataFrame) -> DataFrame:
    word_totals = assigned_vectors.groupBy("topic", "word").agg(
        F.sum("weight").alias("sum")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        top_n_per_key(word_totals, ["topic"], [F.desc("sum"), "word"], TOP_WORDS)
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("top_words"))
    )


def _run_k_means(vectors: DataFrame, topics: int) -> DataFrame:
    """Assign each ``site`` a ``topic``, initialising the centroids from random sites with distinct texts."""
    seed_sites = [
        site
        for _, site in vectors.groupBy("draw").min("site").orderBy("draw").take(topics)
    ]
    initial_topic = (
        F.array_position(F.lit(seed_sites).cast("array<bigint>"), F.col("site")) - 1
    )
    assigned_vectors = vectors.filter(F.col("site").isin(seed_sites)).withColumn(
        "topic", initial_topic
    )
    prev_objective = 0.0
    assignments = None
    while True:
        centroids, norms = _sum_vectors_by_topic(assigned_vectors, topics)
        if assignments is not None and sum(norms) <= (1 + _TOLERANCE) * prev_objective:
            return assignments
        assignments = materialize(_assign_nearest_topic(vectors, centroids, norms))
        prev_objective = sum(norms)
        assigned_vectors = _join_topics(vectors, assignments)


def _sum_vectors_by_topic(
    assigned_vectors: DataFrame, topics: int
) -> tuple[DataFrame, list[float]]:
    """Return each word's weight ``sums`` by topic, and the L2 norm of each topic's summed vector."""
    sums_sql = ", ".join(
        f"sum(IF(topic = {topic}, weight, 0))" for topic in range(topics)
    )
    norms_sql = ", ".join(
        f"sqrt(zeroifnull(sum(pow(sums[{topic}], 2))))" for topic in range(topics)
    )
    centroids = assigned_vectors.groupBy("word", "common").agg(
        F.expr(f"array({sums_sql})").alias("sums")
    )
    return materialize_with_aggregate(centroids, F.expr(f"array({norms_sql})"))


def _assign_nearest_topic(
    vectors: DataFrame, centroids: DataFrame, norms: list[float]
) -> DataFrame:
    """Assign each site to its nearest centroid, or by its text hash if it shares no word with any of them."""
    # Scale to integers so that sums are order-independent and identical texts get identical topics.
    scales = [1e12 / norm if norm else 0.0 for norm in norms]
    cosines_sql = ", ".join(
        f"sum(bigint(weight * sums[{topic}] * scales[{topic}]))"
        for topic in range(len(scales))
    )
    is_common = F.col("common")
    common_centroids, rare_centroids = (
        centroids.filter(condition).drop("common")
        for condition in (is_common, ~is_common)
    )
    common_entries = vectors.filter(is_common).join(
        F.broadcast(common_centroids), "word", "left"
    )
    rare_entries = lookup_join(vectors.filter(~is_common), rare_centroids, "word")
    scores = common_entries.unionByName(rare_entries).withColumn(
        "scales", F.lit(scales)
    )
    scores = scores.groupBy("site", "draw").agg(
        F.expr(f"array({cosines_sql})").alias("cosines")
    )
    nearest_topic = F.array_position("cosines", F.array_max("cosines")) - 1
    return scores.select(
        "site",
        F.coalesce(nearest_topic, F.pmod("draw", len(scales)))
        .cast("int")
        .alias("topic"),
    )
