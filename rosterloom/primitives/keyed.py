"""Per-key row selection and joins that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, plus any per-key ``aggregates``.

    Uses an aggregation rather than a window, so each input partition shuffles only one row per key.
    """
    return _pick_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key in ascending ``order_by`` order. See ``first_per_key``."""
    return _pick_row_per_key(F.max_by, df, keys, order_by, aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Because the limit is a literal, Spark applies it within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with at most a few rows per key.

    The join is null-safe, which also gives each side its own shuffle. Adaptive query execution
    needs that to split a skewed partition; it cannot do so when the join reuses the partitioning
    of the aggregation that produced ``lookup_df``.
    """
    key_aliases = {
        name: f"_key_{name}"
        for name in ([join_key] if isinstance(join_key, str) else join_key)
    }
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, max_cells: int
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Uses a Bloom filter of at most ``max_cells`` 64-bit cells, which bounds the broadcast size. The
    false positive rate is under 1% at four keys per cell and rises as the filter fills up.
    """
    cell_index = F.pmod(F.xxhash64(key), F.lit(max(max_cells, 1)))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`, {seed}) & 63)" for seed in range(3))
    )
    bloom_df = keys_df.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (cell_index == F.col("_cell")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_df), may_match, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    With a plain projection, predicate pushdown copies the whole expression into the filter.
    A filter on a generator's output cannot be pushed below it, which avoids the re-evaluation.
    """
    return F.inline(F.array(struct))


def _pick_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    non_key_struct = F.struct(*(f"`{name}`" for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated_df.select("*", "_row.*").drop("_row")
