"""Fetch log analysis: host health, broken links and page changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_graded
from rosterloom.functions.logs import (
    fetch_failed,
    is_successful_call,
    is_http_error_status,
    utc_day,
)
from rosterloom.functions.text import null_to_empty
from rosterloom.functions.urls import strip_fragment
from rosterloom.operators.pages import (
    FETCH_ORDER,
    build_link_table,
    parse_pages,
    prefilter_fetches,
)
from rosterloom.primitives.keyed import last_per_key, lookup_join, union_all
from rosterloom.primitives.ordering import running_last, with_running_aggregates
from rosterloom.primitives.scratch import materialize

# HTTP statuses indicating that a host blocked or rate-limited the crawler.
REFUSAL_STATUSES = (403, 429)

# Sketch sizes. They give a standard error of 0.8% on distinct counts, a rank error of 0.1% on
# percentiles, and an error under 0.03% of all links on link counts.
_HLL_BITS = 14
_PERCENTILE_ACCURACY = 1_000
_TRACKED_HOSTS = 10_000


def summarize_host_health(fetches: DataFrame) -> DataFrame:
    """Return per-host fetch counts, failure counts by type and mean latency."""
    is_network_error = F.col("error_text").isNotNull()
    deduplicated = fetches.select(
        "fetch_id",
        null_to_empty("host").alias("host"),
        "url",
        "elapsed_ms",
        is_network_error.alias("broke"),
        F.when(~is_network_error & is_http_error_status(), F.col("http_status")).alias(
            "error_status"
        ),
    ).distinct()
    network_errors = F.count_if("broke")
    http_errors = F.count("error_status")
    return deduplicated.groupBy("host").agg(
        F.count("*").alias("fetch_count"),
        F.count_distinct("url").alias("url_count"),
        network_errors.alias("network_errors"),
        http_errors.alias("http_errors"),
        F.count_if(F.col("error_status").isin(*REFUSAL_STATUSES)).alias("refused"),
        ((network_errors + http_errors) / F.count("*")).alias("failure_rate"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def estimate_latency_percentiles(fetches: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 fetch latency for each host."""
    timed_fetches = fetches.filter(F.col("elapsed_ms").isNotNull())
    deduplicated = timed_fetches.select(
        "fetch_id", null_to_empty("host").alias("host"), "elapsed_ms"
    ).distinct()
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "elapsed_ms", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return deduplicated.groupBy("host").agg(
        F.count("*").alias("fetch_count"),
        *(
            estimates[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_crawl_coverage(fetches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of fetched URLs and hosts."""
    col_names = ("url", "host")
    # Hash the values first because the HLL sketch ignores empty strings.
    hashes = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in col_names
    }
    daily_sketches = fetches.groupBy(utc_day("fetched_at").alias("fetch_day")).agg(
        *(
            F.hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in hashes.items()
        )
    )
    # An unpartitioned window is safe here: there is only one pair of sketches per calendar day.
    cumulative_window = Window.orderBy("fetch_day")
    return daily_sketches.select(
        "fetch_day",
        *(F.hll_sketch_estimate(name).alias(f"day_{name}s") for name in col_names),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"total_{name}s"
            )
            for name in col_names
        ),
    )


def find_frequent_link_hosts(fetches: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find hosts receiving roughly ``min_share`` or more of all links, using a one-pass top-k sketch."""
    # Set the cutoff slightly below ``min_share`` so that sketch error cannot drop a qualifying host.
    cutoff = 0.9 * min_share
    top_hosts = F.expr(f"approx_top_k(netloc, {int(2 / cutoff)}, {_TRACKED_HOSTS})")
    links = build_link_table(fetches).filter(F.col("netloc") != "")
    return (
        links.agg(F.count("*").alias("links"), top_hosts.alias("top"))
        .select("links", F.inline("top").alias("netloc", "link_count"))
        .filter(F.col("link_count") >= cutoff * F.col("links"))
        .drop("links")
    )


def find_broken_links(fetches: DataFrame) -> DataFrame:
    """Return the link targets whose latest fetch failed, with inbound link and page counts."""
    latest_fetches = last_per_key(
        fetches.select("url", *FETCH_ORDER, "http_status", "error_text"),
        ["url"],
        FETCH_ORDER,
        F.max(F.when(~fetch_failed(), F.col("fetched_at"))).alias("last_ok_at"),
    )
    links_by_target = build_link_table(fetches).groupBy(
        strip_fragment("target").alias("target")
    )
    inbound_counts = links_by_target.agg(
        F.count("*").alias("link_count"), F.count_distinct("url").alias("page_count")
    )
    failed_targets = latest_fetches.filter(fetch_failed()).withColumnRenamed(
        "url", "target"
    )
    return failed_targets.join(inbound_counts, "target").select(
        "target", "http_status", "error_text", "link_count", "page_count", "last_ok_at"
    )


def detect_page_changes(fetches: DataFrame) -> DataFrame:
    """Classify the change between consecutive successful fetches of a URL as text, markup or none.

    Response bodies are reduced to SHA-256 digests before sorting.
    """
    successful = fetches.filter(~fetch_failed())
    refetch_flags = successful.groupBy("url").agg(
        (F.min("fetch_id") < F.max("fetch_id")).alias("refetched")
    )
    refetched = prefilter_fetches(successful, refetch_flags.filter("refetched"), "url")
    bodies = refetched.select(
        "url", *FETCH_ORDER, "html", F.sha2(null_to_empty("html"), 256).alias("body")
    )
    versions = parse_pages(bodies).withColumn("text", F.sha2("text", 256)).distinct()
    previous_version = running_last(F.struct("fetch_id", "body", "text", "text_chars"))
    change_kind = (
        F.when(F.col("body") == F.col("before.body"), "none")
        .when(F.col("text") == F.col("before.text"), "markup")
        .otherwise("text")
    )
    return (
        with_running_aggregates(versions, ["url"], FETCH_ORDER, before=previous_version)
        .filter(F.col("before").isNotNull())
        .select(
            "fetch_id",
            "url",
            F.col("before.fetch_id").alias("previous_fetch_id"),
            change_kind.alias("change_kind"),
            (F.col("text_chars") - F.col("before.text_chars")).alias("chars_delta"),
        )
    )


def find_stale_reports(
    master: DataFrame, fetches: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the graded rows whose home page text has changed since it was last scored."""
    graded = master.filter(is_graded()).select("row_id", "website")
    scorings = (
        calls.filter(is_successful_call())
        .groupBy("website")
        .agg(F.max("called_at").alias("scored_at"))
        .join(graded.select("website").distinct(), "website")
    )
    candidates = materialize(
        _find_refetched_scorings(scorings, fetches.filter(~fetch_failed()))
    )
    versions = ("scored", "current")
    fetch_ids = candidates.select(
        F.explode(F.array(*(f"{v}_fetch_id" for v in versions))).alias("fetch_id")
    )
    pages = parse_pages(
        prefilter_fetches(fetches.select("fetch_id", "html"), fetch_ids, "fetch_id")
    )
    digests = materialize(
        pages.select("fetch_id", F.sha2("text", 256).alias("digest")).distinct()
    )
    for version in versions:
        join_key = f"{version}_fetch_id"
        candidates = lookup_join(candidates, digests.toDF(join_key, version), join_key)
    stale = candidates.filter(F.col("scored") != F.col("current")).drop(*versions)
    return lookup_join(graded, stale, "website", "inner")


def _find_refetched_scorings(scorings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return scorings whose page was fetched before and after, with the scored and current fetch ids.

    The as-of join unions scorings and fetches into one timeline per URL, which avoids a many-to-many
    join between the scorings and fetches of a popular URL.
    """
    timeline = union_all(
        [
            fetches.select(
                "url", F.col("fetched_at").alias("scored_at"), "fetch_id"
            ).distinct(),
            scorings.withColumn("url", strip_fragment("website")),
        ]
    )
    # Fetch rows have a null website, so they sort before scorings with the same timestamp.
    order_by = ["scored_at", "website", "fetch_id"]
    filled = with_running_aggregates(
        timeline, ["url"], order_by, scored_fetch_id=running_last(F.col("fetch_id"))
    )
    latest_fetches = fetches.groupBy("url").agg(
        F.max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("current_fetch_id")
    )
    return (
        lookup_join(filled.filter(F.col("website").isNotNull()), latest_fetches, "url")
        .filter(F.col("scored_fetch_id") != F.col("current_fetch_id"))
        .select("website", "scored_at", "scored_fetch_id", "current_fetch_id")
    )
