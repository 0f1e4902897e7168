"""Compute Mahalanobis distances from per-group minimum covariance determinant (MCD) estimates.

The estimate is the mean and covariance of the most concentrated subset of a group, found by the
concentration steps of Rousseeuw and Van Driessen's FAST-MCD (1999). The identity is added to the
covariance, as in Boudt et al. (2020), so that a nearly constant feature does not make it singular.

As in FAST-MCD, many random starts are evaluated on a small sample, and the best is refined on all rows.
Refinement never collects a group: moments are aggregated in narrow distance buckets (shells), and the
innermost shells that cover the support fraction of the group give the next estimate.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.llm.steps import materialize_to_scratch
from rosterloom.primitives.keyed import lookup_join

# Initialisation: expected sample size per group, number of random starts, and concentration steps per start.
START_ROWS, STARTS, START_STEPS = 256, 32, 8
MAX_STEPS = 50
# Stop iterating when no group's log determinant decreases by more than this.
_TOLERANCE = 0.005
# Coordinates are rounded to this grid so their sums are exact in any order and results are deterministic.
_GRID = 64
_SHELLS_PER_LOG = 32
_MODEL_SCHEMA = (
    "group string, center array<double>, precision array<double>, log_det double"
)


def compute_robust_distances(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Add the ``squared_distance`` of each row's ``vector`` from the MCD estimate of its ``group``.

    ``support`` is the fraction of a group used to fit its estimate. Vectors should be scaled so that
    a difference of 1 is normal even among otherwise identical rows. ``points`` is scanned once per
    step, so it should be materialized.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1.")
    points = points.withColumn(
        "vector", F.transform("vector", lambda x: F.rint(x * _GRID) / _GRID)
    )
    with_group_size = lookup_join(
        points, points.groupBy("group").count(), "group", "inner"
    )
    sampled_groups = with_group_size.filter(
        F.pmod(F.xxhash64(*points.columns), "count") < START_ROWS
    ).groupBy("group")
    models = materialize_to_scratch(
        sampled_groups.applyInArrow(
            lambda rows: _select_initial_estimate(rows, dimensions, support),
            _MODEL_SCHEMA,
        )
    )
    concentration_step = partial(_run_concentration_step, dimensions, support)
    for _ in range(MAX_STEPS):
        shell_moments = _compute_shell_moments(
            _with_squared_distance(points, models, dimensions), dimensions
        )
        models = materialize_to_scratch(
            shell_moments.mapInArrow(
                concentration_step, f"{_MODEL_SCHEMA}, gain double"
            )
        )
        if models.filter(F.col("gain") > _TOLERANCE).isEmpty():
            break
    return _with_squared_distance(points, models, dimensions).select(
        *points.columns, "squared_distance"
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    return NormalDist(
        1 - 2 / (9 * degrees_of_freedom), math.sqrt(2 / (9 * degrees_of_freedom))
    )


def _regularised_scatter(covariance: np.ndarray, support: float) -> np.ndarray:
    """Apply the MCD consistency correction for normal data to the covariance, then regularise it."""
    dimensions = covariance.shape[-1]
    cutoff = chi_square_quantile(support, dimensions) / (dimensions + 2)
    return covariance * support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        cutoff ** (1 / 3)
    ) + np.eye(dimensions)


def _support_size(num_rows: float, dimensions: int, support: float) -> float:
    return min(max(support * num_rows, (num_rows + dimensions + 1) / 2), num_rows)


def _select_initial_estimate(
    sample: pa.Table, dimensions: int, support: float
) -> pa.Table:
    """Run concentration steps from random minimal subsets and return the lowest-determinant estimate."""
    vectors = np.array(sorted(sample["vector"].to_pylist()))
    support_size = math.ceil(_support_size(len(vectors), dimensions, support))
    subsets = np.random.default_rng(0).integers(
        len(vectors), size=(STARTS, dimensions + 1)
    )
    for _ in range(START_STEPS):
        centers = vectors[subsets].mean(axis=1, keepdims=True)
        subset_deviations = vectors[subsets] - centers
        deviations = vectors - centers
        scatters = _regularised_scatter(
            subset_deviations.mT @ subset_deviations / subsets.shape[1], support
        )
        subsets = np.argsort(
            (deviations @ np.linalg.inv(scatters) * deviations).sum(axis=2)
        )[:, :support_size]
    best_index = np.linalg.slogdet(scatters).logabsdet.argmin()
    estimate = {
        "center": list(centers[best_index]),
        "precision": [np.linalg.inv(scatters[best_index]).ravel()],
    }
    return pa.table({"group": sample["group"][:1], **estimate, "log_det": [math.inf]})


def _with_squared_distance(
    points: DataFrame, models: DataFrame, dimensions: int
) -> DataFrame:
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * d{i} * d{j}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return (
        lookup_join(points, models, "group", "inner")
        .withColumns(
            {f"d{i}": F.expr(f"vector[{i}] - center[{i}]") for i in range(dimensions)}
        )
        .withColumn("squared_distance", F.expr(f"greatest(0, {' + '.join(terms)})"))
    )


def _compute_shell_moments(distances: DataFrame, dimensions: int) -> DataFrame:
    """Sum the pairwise products of ``(1, *vector)`` per group and shell, ordered by increasing distance."""
    factors = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    shell = F.floor(F.log1p("squared_distance") * _SHELLS_PER_LOG).alias("shell")
    shells = distances.groupBy("group", "log_det", shell).agg(
        F.expr(f"array({sums_sql})").alias("sums")
    )
    sorted_shells = F.sort_array(F.collect_list(F.struct("shell", "sums")))
    return shells.groupBy("group", "log_det").agg(sorted_shells["sums"].alias("shells"))


def _run_concentration_step(
    dimensions: int, support: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        estimates = (
            _estimate_location_and_scatter(
                np.array(shells.as_py()), dimensions, support
            )
            for shells in batch["shells"]
        )
        centers, scatters = zip(*estimates)
        log_dets = np.linalg.slogdet(scatters).logabsdet
        yield pa.record_batch(
            {
                "group": batch["group"],
                "center": list(centers),
                "precision": list(np.linalg.inv(scatters).reshape(len(batch), -1)),
                "log_det": log_dets,
                "gain": batch["log_det"].to_numpy() - log_dets,
            }
        )


def _estimate_location_and_scatter(
    shells: np.ndarray, dimensions: int, support: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and regularised scatter of the support rows. The boundary shell is weighted fractionally."""
    counts = shells[:, 0]
    support_size = _support_size(counts.sum(), dimensions, support)
    weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
    moments = np.zeros((dimensions + 1, dimensions + 1))
    upper_triangle = np.triu_indices(dimensions + 1)
    moments[upper_triangle] = moments.T[upper_triangle] = (
        weights @ shells / (weights @ counts)
    )
    center = moments[0, 1:]
    return center, _regularised_scatter(
        moments[1:, 1:] - np.outer(center, center), support
    )
