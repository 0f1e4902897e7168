"""Suggest research tags from home page text.

Uses a Rocchio classifier with centred class means: a word's contribution to a tag is how much more weight
it has on that tag's sites than across the training set. The model is a table with one hashed vector per
tag and is not pruned. Each task loads one bounded-size block of tags and streams sites through it. Every
site is scored against the most common tags, then only against those blocks of rarer tags that could
change its suggestions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.functions.text import words
from rosterloom.learning.examples import assign_split
from rosterloom.learning.predictors import TrainingResult, build_training_result
from rosterloom.learning.vectors import NUM_HASHED_FEATURES, compute_tfidf_weights
from rosterloom.learning.word_index import InvertedIndex
from rosterloom.primitives.keyed import lookup_join, top_n_per_key, union_all
from rosterloom.primitives.ordering import with_running_aggregates, running_sum
from rosterloom.primitives.outputs import write_table
from rosterloom.primitives.scratch import materialize, materialize_with_aggregate
from rosterloom.primitives.settings import get_shuffle_partitions

NUM_SUGGESTIONS = 3
# Smoothing term added to each tag's site count to down-weight tags seen only once or twice.
_PRIOR_SITES = 3
# Number of most common tags that every site is scored against.
_LEADING_TAGS = 128
# Per-task memory limits: approximate weights per block, maximum tags per block and scores per step.
_WEIGHTS_PER_BLOCK = 1 << 21
_TAGS_PER_BLOCK = 1 << 13
_SCORES_PER_STEP = 1 << 18
_SITES_PER_TASK = 1 << 18
_SITES_PER_STEP = 1 << 10
# Sites with more tags than this are salted across several tasks to limit skew.
_TAGS_PER_PART = 64
_WORDS_PER_CHUNK = 8192


@dataclass(frozen=True)
class TagModel:
    """The ``sites`` count and summed site vector per ``tag``. The null tag holds the totals for all sites."""

    vectors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TagModel":
        return cls(spark.read.parquet(f"{path}/vectors"))

    def common_tags(self) -> list[str]:
        """Return the most frequent tags, which are the default suggestions for a text with no known words."""
        tags = self.vectors.dropna(subset="tag").select("tag", "sites")
        return [
            row.tag
            for row in tags.orderBy(F.desc("sites"), "tag").take(NUM_SUGGESTIONS)
        ]

    def suggest(self, sites: DataFrame) -> DataFrame:
        """Replace each site's ``text`` with its top tags, one row per ``tag`` with its rank in ``place``."""
        features = sites.select(
            "site",
            F.array_distinct(F.transform(words("text"), _feature_index)).alias("words"),
        )
        features, site_count = materialize_with_aggregate(features, F.count("*"))
        tags = self._tag_blocks()
        head_tags = tags.filter("leading")
        tail_tags = tags.filter("NOT leading")
        top_tags = _select_top_tags(
            self._scores(
                features.withColumn("to_beat", F.lit(-math.inf)), site_count, head_tags
            )
        )
        if not tail_tags.isEmpty():
            top_tags = materialize(top_tags)
            features = features.join(
                top_tags.groupBy("site").agg(F.min("score").alias("to_beat")), "site"
            )
            top_tags = _select_top_tags(
                union_all([top_tags, self._scores(features, site_count, tail_tags)])
            )
        return sites.drop("text").join(top_tags.drop("sites", "score"), "site")

    def _tag_blocks(self) -> DataFrame:
        """Assign each ``tag`` to a ``block`` by descending frequency and flag the most common as ``leading``.

        By the Cauchy-Schwarz inequality, a site with k words scores at most sqrt(k) times the tag's ``ceiling``.
        """
        squared_norm = F.aggregate(
            "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
        )
        tags = self.vectors.dropna(subset="tag").select(
            "tag",
            (-F.col("sites")).alias("rarity"),
            F.greatest(
                F.size("words"), F.lit(_WEIGHTS_PER_BLOCK // _TAGS_PER_BLOCK)
            ).alias("load"),
            # The last factor adds a margin for floating-point error.
            (
                F.sqrt(F.zeroifnull(squared_norm) / (F.col("sites") + _PRIOR_SITES))
                * (1 + 1e-9)
            ).alias("ceiling"),
        )
        prefix_sums = {
            "tags_before": running_sum(F.lit(1)),
            "load_before": running_sum(F.col("load")),
        }
        return with_running_aggregates(
            materialize(tags), [], ["rarity", "tag"], **prefix_sums
        ).select(
            "tag",
            "ceiling",
            (F.col("tags_before") < _LEADING_TAGS).alias("leading"),
            F.floor(F.col("load_before") / _WEIGHTS_PER_BLOCK).alias("block"),
        )

    def _scores(self, sites: DataFrame, site_count: int, tags: DataFrame) -> DataFrame:
        """Return each site's top tags from every block of ``tags`` that could exceed its ``to_beat`` score."""
        # Safe to collect: there is only one row per block.
        bound_by_block = dict(tags.groupBy("block").max("ceiling").collect())
        blocks = range(
            min(bound_by_block, default=0), max(bound_by_block, default=0) + 1
        )
        parallelism = sites.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(parallelism / len(blocks)),
            math.ceil(site_count / _SITES_PER_TASK),
        )
        upper_bounds = F.posexplode(
            F.lit([bound_by_block.get(block, 0.0) for block in blocks])
        )
        candidates = (
            sites.select("*", upper_bounds.alias("block", "ceiling"))
            .filter(
                F.sqrt(F.greatest(F.size("words"), F.lit(0))) * F.col("ceiling")
                > F.col("to_beat")
            )
            .select(
                "site",
                "words",
                "block",
                F.pmod(F.hash("site"), F.lit(num_shards)).alias("lane"),
            )
        )
        global_vector = self.vectors.filter(F.col("tag").isNull()).withColumn(
            "block", _explode_range(len(blocks))
        )
        tag_vectors = self.vectors.join(
            tags.select("tag", (F.col("block") - blocks.start).alias("block")), "tag"
        )
        tag_vectors = union_all([tag_vectors, global_vector]).withColumn(
            "lane", _explode_range(num_shards)
        )
        return (
            union_all([candidates, tag_vectors])
            .repartitionById(
                len(blocks) * num_shards,
                (F.col("block") * num_shards + F.col("lane")).cast("int"),
            )
            .sortWithinPartitions(F.asc_nulls_first("site"))
            .mapInArrow(
                _top_tags_in_block,
                "site bigint, tag string, sites bigint, score double",
            )
        )


def train_tags(sites: DataFrame, tags: DataFrame, model_path: str) -> TrainingResult:
    """Fit the tag model on the train split, save it and suggest tags for every site."""
    tagged_sites = tags.select("website", F.lit(True).alias("tagged")).distinct()
    split = assign_split(F.when(F.col("tagged"), F.col("site")))
    is_train = F.col("split") == "train"
    sites, train_count = materialize_with_aggregate(
        sites.join(tagged_sites, "website", "left").select(
            "website", "site", split, "text"
        ),
        F.count_if(is_train),
    )
    labels = materialize(lookup_join(tags, sites.drop("text"), "website", "inner"))
    model = _fit_tag_model(
        sites.filter(is_train), labels.filter(is_train), train_count, model_path
    )
    suggestions = materialize(model.suggest(sites))
    metrics = _count_test_hits(labels, suggestions, model.common_tags())
    return build_training_result(
        suggestions.select("website", "place", "split", "tag"), **metrics
    )


def _fit_tag_model(
    sites: DataFrame, tags: DataFrame, site_count: int, model_path: str
) -> TagModel:
    # Round to integers so that sums are order-independent and identical texts get identical suggestions.
    entry = F.struct(
        _feature_index(F.col("word")).alias("word"),
        F.rint(F.col("weight") * 1e6).alias("weight"),
    )
    vectors = (
        compute_tfidf_weights(sites, site_count)
        .groupBy("site")
        .agg(F.collect_list(entry).alias("entries"))
    )
    tags = union_all([tags.select("site", "tag"), sites.select("site")])
    salt_counts = tags.groupBy("site").agg(
        F.ceil(F.count("*") / _TAGS_PER_PART).alias("parts")
    )
    salted_tags = lookup_join(tags, salt_counts, "site").groupBy(
        "site", F.pmod(F.hash("tag"), "parts").alias("part")
    )
    tag_sums = (
        lookup_join(
            salted_tags.agg(F.collect_list(F.struct("tag")).alias("tags")),
            vectors,
            "site",
            "inner",
        )
        .repartition(get_shuffle_partitions(sites.sparkSession), "site", "part")
        .select(F.inline("tags"), "entries")
        .select("tag", F.inline("entries"))
        .groupBy("tag", "word")
        .agg(F.sum("weight").alias("weight"))
        # Collect in small chunks, since entries are heap objects until they are packed into arrays.
        .groupBy("tag", F.floor(F.col("word") / _WORDS_PER_CHUNK))
        .agg(F.collect_list(F.struct("word", "weight")).alias("entries"))
        .groupBy("tag")
        .agg(
            F.expr(
                "collect_list(struct(entries.word AS words, entries.weight AS weights)) AS pieces"
            )
        )
    )
    model_df = lookup_join(tags.groupBy("tag").count(), tag_sums, "tag").selectExpr(
        "tag",
        "count AS sites",
        "flatten(pieces.words) AS words",
        "flatten(pieces.weights) AS weights",
    )
    return TagModel(write_table(model_df, f"{model_path}/vectors"))


def _feature_index(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_HASHED_FEATURES))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _select_top_tags(scores: DataFrame) -> DataFrame:
    return top_n_per_key(
        scores, ["site"], [F.desc("score"), F.desc("sites"), "tag"], NUM_SUGGESTIONS
    )


def _top_tags_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each site's top tags within one block, breaking ties in favour of the more common tag.

    The block's tag vectors must precede the site rows in ``batches``.
    """
    tag_batches = []
    for first_site_batch in batches:
        tag_batches.append(
            first_site_batch.slice(0, first_site_batch["site"].null_count)
        )
        if len(tag_batches[-1]) < len(first_site_batch):
            break
    else:
        return
    tags, index, site_count = _build_tag_index(pa.Table.from_batches(tag_batches))
    tag_batches.clear()
    tag_counts = tags["sites"].to_numpy()
    top_n = min(NUM_SUGGESTIONS, len(tags))
    chunk_size = min(_SITES_PER_STEP, _SCORES_PER_STEP // (len(tags) + 1))
    for batch in chain([first_site_batch], batches):
        for start in range(batch["site"].null_count, len(batch), chunk_size):
            sites = batch.slice(start, chunk_size)
            tag_sums, global_sums = np.hsplit(index.sums(sites["words"]), [len(tags)])
            global_means = global_sums.sum(axis=1) / max(site_count, 1)
            scores = (tag_sums - np.outer(global_means, tag_counts)) / np.sqrt(
                tag_counts + _PRIOR_SITES
            )
            rows = np.arange(len(sites))
            for _ in range(top_n):
                top_indices = scores.argmax(axis=1)
                columns = [
                    sites["site"],
                    *tags.take(top_indices).columns,
                    scores[rows, top_indices],
                ]
                yield from pa.table(
                    columns, ["site", "tag", "sites", "score"]
                ).to_batches()
                scores[rows, top_indices] = -np.inf


def _build_tag_index(vectors: pa.Table) -> tuple[pa.Table, InvertedIndex, int]:
    """Return the tags by descending frequency, their inverted index (null tag last) and the total site count."""
    global_vector = vectors.filter(vectors["tag"].is_null())
    tags = vectors.filter(vectors["tag"].is_valid()).sort_by(
        [("sites", "descending"), ("tag", "ascending")]
    )
    index = InvertedIndex(pa.concat_tables([tags, global_vector]))
    return tags.select(["tag", "sites"]), index, global_vector["sites"].to_numpy().sum()


def _count_test_hits(
    labels: DataFrame, suggestions: DataFrame, common_tags: list[str]
) -> dict[str, int]:
    """Count the test sites with at least one correct tag, for the model and for the common-tags baseline."""
    hits_per_site = (
        labels.filter(F.col("split") == "test")
        .join(suggestions, ["website", "tag"], "left")
        .groupBy("website")
        .agg(
            F.bool_or(F.col("place").isNotNull()).alias("hit"),
            F.bool_or(F.col("tag").isin(common_tags)).alias("baseline_hit"),
        )
    )
    totals = hits_per_site.agg(
        F.count("*").alias("test_sites"),
        F.count_if("hit").alias("hits"),
        F.count_if("baseline_hit").alias("baseline_hits"),
    )
    return totals.first().asDict()
