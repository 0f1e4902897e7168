"""Materialized steps that keep long jobs recoverable and limit disk usage to that of the largest step."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from rosterloom.primitives.scratch import materialize, materialize_steps
from rosterloom.primitives.settings import session_settings

# Without this setting, shuffle files remain on disk until the driver JVM runs garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            arg.sparkSession
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame)
        )
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            return materialize_steps(spark, lambda: step(*args, **kwargs))

    return wrapper
