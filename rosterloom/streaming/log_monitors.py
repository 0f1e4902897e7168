"""Streaming jobs over the page fetch and model call logs.

Log rows can be duplicated and arrive weeks late. By default there is no watermark, so late rows are
never dropped and seen ids stay in Spark's state store (RocksDB on disk, regardless of session config).
If lateness is bounded, set ``max_delay`` (e.g. ``"60 days"``) to let Spark evict older state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions.logs import (
    fetch_failed,
    is_successful_call,
    is_other_error,
    is_quota_error,
    utc_hour,
)
from rosterloom.functions.urls import strip_fragment
from rosterloom.operators.pages import FETCH_ORDER, extract_fetch_bodies
from rosterloom.primitives.keyed import last_per_key, union_all
from rosterloom.primitives.scratch import materialize
from rosterloom.sources.keyed_table import BucketedTable, KeyedTable
from rosterloom.streaming.options import StreamOptions

TRACE_SCHEMA = "call_id bigint, fetch_id bigint, website string, delay_ms bigint"


def maintain_page_store(
    fetches: DataFrame, store: BucketedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert each URL's latest fetch and last success time into a table keyed by ``url``.

    Each micro-batch reads only the buckets it touches and skips the stored HTML. A stored successful
    fetch that is still the latest is also the last success, so its row needs no update.
    """

    def upsert_batch(batch: DataFrame, _: int) -> None:
        pages = _latest_page_per_url(batch)
        if store.exists():
            pages = materialize(pages)
            stored = (
                store.read_buckets_of(pages)
                .drop("bucket", "html")
                .join(pages, "url", "left_semi")
            )
            merged = _latest_page_per_url(
                union_all([pages, stored.withColumn("stands", F.col("ok"))])
            )
            pages = merged.filter("stands IS NOT TRUE").drop("stands")
        store.upsert(pages)

    entries = extract_fetch_bodies(fetches).withColumn(
        "last_ok_at", F.when(F.col("ok"), F.col("fetched_at"))
    )
    return options.for_each_batch(entries, upsert_batch)


def monitor_quota(
    calls: DataFrame,
    hourly_stats: KeyedTable,
    options: StreamOptions,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Upsert call, error and token counts into a table keyed by ``model_name`` and ``hour_start``."""
    tokens = F.zeroifnull("prompt_tokens").cast("bigint") + F.zeroifnull(
        "output_tokens"
    )
    call_metrics = calls.select(
        "call_id",
        "called_at",
        "model_name",
        is_quota_error().alias("quota"),
        is_other_error().alias("other"),
        tokens.alias("tokens"),
    )
    counts = (
        _deduplicate_log(call_metrics, "call_id", "called_at", max_delay)
        .groupBy("model_name", F.window("called_at", "1 hour").alias("hour_start"))
        .agg(
            F.count("*").alias("call_count"),
            F.count_if("quota").alias("quota_errors"),
            F.count_if("other").alias("other_errors"),
            F.sum("tokens").alias("tokens"),
        )
        .withColumn("hour_start", F.col("hour_start.start"))
    )
    return options.for_each_batch(
        counts, lambda batch, _: hourly_stats.upsert(materialize(batch)), "update"
    )


def trace_answers(
    fetches: DataFrame,
    calls: DataFrame,
    path: str,
    options: StreamOptions,
    max_delay: str | None = None,
    num_salts: int = 4,
) -> StreamingQuery:
    """Join successful calls to successful fetches of their page in the prior hour and append to ``path``.

    The join key includes the URL and the UTC hour, so a popular URL is spread across many tasks and
    each call is compared with only two hourly buckets of fetches. Streaming joins cannot split skewed
    keys at runtime, so the fetches for each URL and hour are also salted into ``num_salts`` buckets.
    Do not change that value while reusing a checkpoint.
    """
    fetched_at = F.col("fetched_at")
    called_at = F.col("called_at")
    one_hour = F.expr("INTERVAL 1 HOUR")
    ok_fetches = fetches.filter(~fetch_failed()).select("fetch_id", "fetched_at", "url")
    ok_calls = calls.filter(is_successful_call()).select(
        "call_id", "called_at", "website"
    )
    hour_buckets = F.explode(
        F.array(utc_hour(called_at - one_hour), utc_hour(called_at))
    )
    ok_calls = _deduplicate_log(ok_calls, "call_id", "called_at", max_delay).withColumn(
        "hour", hour_buckets
    )
    joined = ok_calls.withColumn("salt", F.explode(F.lit(list(range(num_salts))))).join(
        _deduplicate_log(ok_fetches, "fetch_id", "fetched_at", max_delay),
        (strip_fragment("website") == F.col("url"))
        & (utc_hour(fetched_at) == F.col("hour"))
        & (F.pmod(F.hash("fetch_id"), F.lit(num_salts)) == F.col("salt"))
        & called_at.between(fetched_at, fetched_at + one_hour),
    )
    delay_ms = F.floor((F.unix_micros(called_at) - F.unix_micros(fetched_at)) / 1000)
    traces = joined.select("call_id", "fetch_id", "website", delay_ms.alias("delay_ms"))
    return options.to_parquet(traces, path)


def _deduplicate_log(
    log: DataFrame, id_column: str, time_column: str, max_delay: str | None
) -> DataFrame:
    """Drop duplicate log rows. Duplicates share an event time, so a watermark can expire their state."""
    if max_delay:
        log = log.withWatermark(time_column, max_delay)
    return log.dropDuplicates([id_column, time_column])


def _latest_page_per_url(entries: DataFrame) -> DataFrame:
    entries = entries.withColumnRenamed("last_ok_at", "_ok_at")
    pages = last_per_key(
        entries, ["url"], FETCH_ORDER, F.max("_ok_at").alias("last_ok_at")
    )
    return pages.drop("_ok_at")
