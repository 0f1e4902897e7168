"""TF-IDF vectors for site texts: exact vectors as DataFrame rows, and hashed features for Spark ML."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.text import WORD, words
from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.ordering import with_running_aggregates, running_sum
from rosterloom.primitives.scratch import materialize

# Size of the hashed feature space, which bounds the size of Spark ML's broadcasts.
NUM_HASHED_FEATURES = 1 << 18
# Maximum number of columns per dense matrix multiplication, which bounds task memory.
_WORDS_PER_PRODUCT = 4096
# Columns from ``build_site_vectors`` that encode a full vector compactly, to reduce shuffle size.
COMPACT_COLUMNS = ("numbers", "counts", "length")


@dataclass(frozen=True)
class IdfTable:
    """Run-length encoded IDF lookup for word IDs assigned in order of document frequency d.

    Stores the first word ID and the IDF, ln(N/d), for each distinct d. A table of E (site, word)
    entries has fewer than sqrt(2E) distinct values of d, so the lookup stays small.
    """

    firsts: np.ndarray
    values: np.ndarray

    def expand(self, vectors: pa.Table) -> pa.Table:
        """Decode ``COMPACT_COLUMNS`` into word IDs (``words``) and exact ``weights``. Runs on executors."""
        word_ids, counts = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("numbers", "counts")
        )
        sizes = pc.list_value_length(vectors["numbers"]).to_numpy()
        raw_weights = (
            counts
            * self.values[np.searchsorted(self.firsts, word_ids, side="right") - 1]
        )
        weights = raw_weights / vectors["length"].to_numpy().repeat(sizes)
        weights = pa.LargeListArray.from_arrays(np.append(0, sizes.cumsum()), weights)
        passthrough = vectors.drop_columns(list(COMPACT_COLUMNS))
        return passthrough.append_column("words", vectors["numbers"]).append_column(
            "weights", weights
        )


def compute_tfidf_weights(sites: DataFrame, site_count: int) -> DataFrame:
    """Return one row per ``site`` and ``word`` with its L2-normalised TF-IDF ``weight``.

    Words that occur on every site have zero IDF and are dropped, as are sites with only such words.
    """
    raw_weight = F.col("raw")
    norm = F.sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("site")))
    entries = _compute_raw_tfidf(
        *_compute_word_frequencies(sites, site_count, []), site_count
    )
    return entries.select("site", "word", (raw_weight / norm).alias("weight"))


def build_site_vectors(
    sites: DataFrame, site_count: int, *passthrough_cols: str
) -> tuple[DataFrame, IdfTable]:
    """Return L2-normalised TF-IDF vectors with one row per site: hashed ``words`` and their ``weights``.

    Each vector is also encoded in ``COMPACT_COLUMNS``, which the returned ``IdfTable`` can expand. Words
    unique to one site count towards its norm but are omitted, since they cannot match another site.
    """
    raw_weight = F.col("raw")
    is_shared = F.col("sites") > 1
    term_counts, doc_freqs = _compute_word_frequencies(
        sites, site_count, passthrough_cols
    )
    doc_freqs = with_running_aggregates(
        doc_freqs, [], ["sites", "word"], number=running_sum(is_shared)
    )
    id_ranges = doc_freqs.filter(is_shared).groupBy(_idf(site_count).alias("rarity"))
    id_ranges = id_ranges.agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    ).collect()
    id_ranges.sort(key=lambda row: row.first)
    idf_table = IdfTable(
        np.array([row.first for row in id_ranges]),
        np.array([row.rarity for row in id_ranges]),
    )
    word_id = F.col("number").cast(
        "int" if all(row.last < 1 << 31 for row in id_ranges) else "bigint"
    )
    entry = F.struct(
        "count", word_id.alias("number"), F.xxhash64("word").alias("word"), raw_weight
    )
    # Repartition before aggregating, since entries take less shuffle space as rows than as short lists.
    entries = _compute_raw_tfidf(term_counts, doc_freqs, site_count).repartition("site")
    vectors = entries.groupBy("site", *passthrough_cols).agg(
        F.sort_array(F.collect_list(F.when(is_shared, entry))).alias("entries"),
        F.sqrt(F.sum(raw_weight * raw_weight)).alias("length"),
    )
    columns = {
        "words": F.col("entries.word"),
        "weights": F.transform("entries.raw", lambda weight: weight / F.col("length")),
        "numbers": F.col("entries.number"),
        "counts": F.col("entries.count").cast("array<int>"),
    }
    return vectors.withColumns(columns).drop("entries"), idf_table


def fit_features(sites: DataFrame) -> tuple[DataFrame, list[Transformer]]:
    """Replace ``text`` with L2-normalised TF-IDF ``features``. Also returns the fitted pipeline stages.

    Term counts are materialised so that training passes do not tokenise the text again.
    """
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=WORD, gaps=False
    )
    tokens = tokenizer.transform(sites).drop("text")
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_HASHED_FEATURES
    )
    term_counts = materialize(hashing_tf.transform(tokens).drop("words"))
    idf_model = IDF(inputCol="counts", outputCol="weights").fit(term_counts)
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    features = normalizer.transform(idf_model.transform(term_counts)).drop(
        "counts", "weights"
    )
    return features, [tokenizer, hashing_tf, idf_model, normalizer]


def dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise dot products of sparse vectors (``words`` and ``weights``). Runs on executors."""
    shared_words = np.intersect1d(
        *(pc.list_flatten(side["words"]).to_numpy() for side in (left, right))
    )
    products = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_words), _WORDS_PER_PRODUCT):
        vocabulary = shared_words[start : start + _WORDS_PER_PRODUCT]
        products += _dense(vocabulary, left) @ _dense(vocabulary, right).T
    return products


def _dense(vocabulary: np.ndarray, vectors: pa.Table) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector and one column per vocabulary word."""
    columns = pc.index_in(pc.list_flatten(vectors["words"]), pa.array(vocabulary))
    rows = pc.list_parent_indices(vectors["words"]).filter(columns.is_valid())
    weights = pc.list_flatten(vectors["weights"]).filter(columns.is_valid())
    matrix = np.zeros((len(vectors), len(vocabulary)))
    matrix[rows.to_numpy(), columns.drop_null().to_numpy()] = weights.to_numpy()
    return matrix


def _compute_word_frequencies(
    sites: DataFrame, site_count: int, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return per-site term frequencies (``count``) and per-word document frequencies (``sites``).

    Words that occur on every site are excluded from the document frequencies.
    """
    occurrences = sites.select(
        "site", *passthrough_cols, F.explode(words("text")).alias("word")
    )
    term_counts = materialize(occurrences.groupBy(occurrences.columns).count())
    # Materialise so that Spark knows the size and can broadcast it when small, instead of shuffling the counts.
    doc_freqs = materialize(
        term_counts.groupBy("word").agg(F.count("*").alias("sites"))
    )
    return term_counts, doc_freqs.filter(F.col("sites") < site_count)


def _compute_raw_tfidf(
    term_counts: DataFrame, doc_freqs: DataFrame, site_count: int
) -> DataFrame:
    """Join the outputs of ``_compute_word_frequencies`` and add the unnormalised TF-IDF weight as ``raw``."""
    return lookup_join(term_counts, doc_freqs, "word", "inner").withColumn(
        "raw", F.col("count") * _idf(site_count)
    )


def _idf(site_count: int) -> Column:
    return F.log(site_count / F.col("sites"))
