"""Linear models that predict the LLM's assessment of a site from its home page text alone."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.reports import MAX_SCORE
from rosterloom.learning.vectors import fit_features
from rosterloom.primitives.scratch import materialize_with_aggregate

log = logging.getLogger(__name__)

_CLASSIFIER_ITERATIONS = 25
# The regression converges slowly once there are thousands of sites.
_REGRESSION_ITERATIONS = 100
# L2 penalties relative to the summed loss. Spark ML expects regParam per training example and, for
# regression, divides it by the label standard deviation.
_CLASSIFIER_L2_PENALTY = 1.0
_REGRESSION_L2_PENALTY = 2.0


@dataclass(frozen=True)
class TrainingResult:
    """A model's predictions for all sites and its evaluation metrics on the test split."""

    predictions: DataFrame
    quality: dict[str, float | None]


def train_high_fit(sites: DataFrame, model_path: str) -> TrainingResult:
    """Fit an ``is_high`` classifier on the train split, save it and add each site's ``probability``."""
    estimates_df, _ = _fit_and_predict(
        sites,
        "is_high",
        lambda train_count, _: LogisticRegression(
            regParam=_CLASSIFIER_L2_PENALTY / train_count,
            standardization=False,
            maxIter=_CLASSIFIER_ITERATIONS,
        ),
        model_path,
    )
    is_test = F.col("split") == "test"
    is_high = F.col("is_high")
    predictions, (positive_count, negative_count) = materialize_with_aggregate(
        estimates_df.withColumnRenamed("estimate", "probability"),
        F.struct(F.count_if(is_test & is_high), F.count_if(is_test & ~is_high)),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    test_df = predictions.filter(is_test).withColumn("label", is_high.cast("double"))
    auc = evaluator.evaluate(test_df) if positive_count and negative_count else None
    return build_training_result(
        predictions, test_sites=positive_count + negative_count, area_under_roc=auc
    )


def train_report_score(sites: DataFrame, model_path: str) -> TrainingResult:
    """Fit a ``score`` regressor on the train split, save it and add each site's ``predicted`` score."""
    estimates_df, label_mean = _fit_and_predict(
        sites,
        "score",
        lambda train_count, label_stddev: LinearRegression(
            regParam=_REGRESSION_L2_PENALTY * label_stddev / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=_REGRESSION_ITERATIONS,
        ),
        model_path,
    )
    clipped_estimate = F.least(
        F.greatest("estimate", F.lit(0.0)), F.lit(float(MAX_SCORE))
    )
    test_label = F.when(F.col("split") == "test", F.col("score"))
    predictions, metrics = materialize_with_aggregate(
        estimates_df.withColumn("predicted", clipped_estimate).drop("estimate"),
        F.struct(
            F.count(test_label).alias("test_sites"),
            F.avg(F.abs(test_label - F.col("predicted"))).alias("mean_error"),
            F.avg(F.abs(test_label - label_mean)).alias("baseline_error"),
        ),
    )
    return build_training_result(predictions, **metrics.asDict())


def apply_saved_model(model_path: str, sites: DataFrame) -> DataFrame:
    """Run a saved model, replacing each site's ``text`` with an ``estimate`` (a probability or a score)."""
    return _select_estimates(PipelineModel.load(model_path).transform(sites), sites)


def build_training_result(
    predictions: DataFrame, **metrics: float | None
) -> TrainingResult:
    log.info("Quality on the held-out sites: %s", metrics)
    return TrainingResult(predictions, metrics)


def _fit_and_predict(
    sites: DataFrame,
    label_col: str,
    estimator_factory: Callable[[int, float], Estimator],
    model_path: str,
) -> tuple[DataFrame, float]:
    """Fit and save a model, then return the estimates for all sites and the mean training label.

    Falls back to predicting the mean if the training labels have no variance.
    """
    train_label = F.when(F.col("split") == "train", F.col(label_col).cast("double"))
    sites, (train_count, label_mean, label_stddev) = materialize_with_aggregate(
        sites,
        F.struct(
            F.count(train_label),
            F.zeroifnull(F.avg(train_label)),
            F.stddev_pop(train_label),
        ),
    )
    if label_stddev:
        input_df, stages = fit_features(sites)
        train_df = input_df.select("features", train_label.alias("label")).dropna(
            subset="label"
        )
        model = estimator_factory(train_count, label_stddev).fit(train_df)
    else:
        input_df, stages = sites, []
        model = SQLTransformer(
            statement=f"SELECT *, double({label_mean}) AS prediction FROM __THIS__"
        )
    PipelineModel([*stages, model]).save(model_path)
    return _select_estimates(model.transform(input_df), sites), label_mean


def _select_estimates(output_df: DataFrame, sites: DataFrame) -> DataFrame:
    is_classifier = "probability" in output_df.columns
    estimate = (
        vector_to_array("probability")[1] if is_classifier else F.col("prediction")
    )
    return output_df.select(*sites.drop("text").columns, estimate.alias("estimate"))
