"""Derive current pages, their text and their links from the fetch log.

The log is by far the largest table. Jobs that need every current page shuffle the bodies once, after
a map-side reduction to one per URL in each input partition. Jobs that need only some pages select the
fetches using narrow columns and parse the bodies in the scan stage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.charsets import decode_body_column
from rosterloom.functions.logs import fetch_failed
from rosterloom.functions.markup import text_and_links, visible_text
from rosterloom.functions.text import trim_and_lower
from rosterloom.functions.urls import (
    Address,
    has_own_path,
    is_valid_authority,
    resolve_url,
    split_url,
    remove_dot_segments,
)
from rosterloom.primitives.keyed import (
    expand_struct_once,
    last_per_key,
    lookup_join,
    bloom_prefilter,
)
from rosterloom.primitives.settings import estimate_size_bytes, limit_arrow_batches

FETCH_ORDER = ("fetched_at", "fetch_id")

# The columns that hold a parsed page's links.
LINK_COLUMNS = ("links", "shared_text")

# The Bloom filter broadcast to every executor uses 8 bytes per page, up to this many pages.
# Beyond that, pages share slots, so some false positives reach the parser.
MAX_BROADCAST_URLS = 4_000_000
# Spark's default minimum split size for a scan.
MIN_BYTES_PER_TASK = 4 << 20
# A Python worker's memory usage is many times the size of its input batch.
MAX_BYTES_PER_BATCH = 1 << 20


def extract_fetch_bodies(fetches: DataFrame) -> DataFrame:
    """Return each fetch with an ``ok`` flag and its ``html``, which is null for failed fetches."""
    ok = ~fetch_failed()
    html = F.when(ok, F.col("html")).alias("html")
    return fetches.select("url", "fetch_id", "fetched_at", ok.alias("ok"), html)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per URL, even if it failed and an older one succeeded."""
    return last_per_key(extract_fetch_bodies(fetches), ["url"], FETCH_ORDER).drop(
        "fetched_at"
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Replace ``body`` and ``content_type`` with ``html``, ``charset`` and ``evidence``."""
    decoded = responses.select(
        "*", expand_struct_once(decode_body_column("body", "content_type"))
    )
    return decoded.drop("body", "content_type")


def parse_pages(pages: DataFrame, with_links: bool = False) -> DataFrame:
    """Replace ``html`` with ``text``, ``text_chars`` and, optionally, the ``LINK_COLUMNS``.

    As a side effect, caps the session's Arrow batch size at ``MAX_BYTES_PER_BATCH``.
    """
    limit_arrow_batches(pages.sparkSession, MAX_BYTES_PER_BATCH)
    if with_links:
        content = expand_struct_once(text_and_links("html"))
    else:
        content = expand_struct_once(F.struct(visible_text("html").alias("text")))
    parsed = pages.select("*", content).drop("html")
    return parsed.withColumn("text_chars", F.length("text").cast("bigint"))


def get_current_pages(fetches: DataFrame, with_links: bool = False) -> DataFrame:
    """Return the parsed page of every URL whose latest fetch succeeded."""
    return parse_pages(get_latest_fetches(fetches).filter("ok").drop("ok"), with_links)


def get_latest_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Return the ``fetch_id`` and ``ok`` flag of the latest fetch per ``url``, without reading bodies."""
    return last_per_key(
        extract_fetch_bodies(fetches).drop("html"), ["url"], FETCH_ORDER
    ).drop("fetched_at")


def prefilter_fetches(
    fetches: DataFrame, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Filter fetches at scan time to those whose ``key`` is in ``lookup_keys``, allowing false positives."""
    return bloom_prefilter(fetches, lookup_keys, key, MAX_BROADCAST_URLS)


def look_up_pages(
    rows: DataFrame, fetches: DataFrame, with_links: bool = False
) -> DataFrame:
    """Join each row to the latest fetch of its ``url``, parsed if ``ok``. ``ok`` is null if never fetched.

    Each page is parsed once, however many rows reference it. A log of a few megabytes has too few
    input partitions for expensive link extraction, so the requested pages are repartitioned first.
    """
    # The result runs in the session of ``rows``, which differs from the log's in a streaming micro-batch.
    limit_arrow_batches(rows.sparkSession, MAX_BYTES_PER_BATCH)
    outcomes = lookup_join(
        rows, get_latest_fetch_outcomes(prefilter_fetches(fetches, rows, "url")), "url"
    )
    bodies = prefilter_fetches(
        fetches.select("fetch_id", "html"), outcomes.filter("ok"), "fetch_id"
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if with_links and estimate_size_bytes(fetches) < parallelism * MIN_BYTES_PER_TASK:
        bodies = bodies.repartition(parallelism, "fetch_id")
    pages = (
        parse_pages(bodies, with_links)
        .withColumnRenamed("fetch_id", "_page")
        .dropDuplicates(["_page"])
    )
    keyed_rows = outcomes.withColumn("_page", F.when(F.col("ok"), F.col("fetch_id")))
    return lookup_join(keyed_rows, pages, "_page").drop("_page")


def lookup_outcome(success_value: Column | str) -> Column:
    """Return ``missing`` or ``failed`` for a ``look_up_pages`` row without a page, else ``success_value``."""
    return (
        F.when(F.col("ok").isNull(), "missing")
        .when(~F.col("ok"), "failed")
        .otherwise(success_value)
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode ``links`` into one row per link, with a 1-based ``link_no``, ``href`` and ``anchor``."""
    other_columns = [name for name in pages.columns if name not in LINK_COLUMNS]
    links = pages.select("*", F.posexplode("links").alias("_index", "_link"))
    shared_anchor = F.substring(
        "shared_text", F.col("_link.at") + 1, F.col("_link.size")
    ).cast("string")
    anchor = F.coalesce("_link.anchor", trim_and_lower(shared_anchor)).alias("anchor")
    return links.select(
        *other_columns, (F.col("_index") + 1).alias("link_no"), "_link.href", anchor
    )


def resolve_links(pages: DataFrame, base: str = "url") -> DataFrame:
    """Explode links and resolve them against ``base``, adding ``target``, ``netloc`` and ``path``.

    All three are null for a link that cannot be resolved.
    """
    links = explode_links(pages.withColumn("_base", split_url(base)))
    base_url = Address.of("_base")
    href = Address.of("_href")
    merged_path = Address.of("_target").path
    target = Address.of("_target")._replace(path=F.col("_path"))
    has_parameters = F.lower(target.scheme).isin(
        "http:", "https:"
    ) & target.path.contains(";")
    path = F.when(has_parameters, F.regexp_replace(target.path, r";[^/]*+\z", ""))
    url_parts = F.struct(
        F.concat(*target).alias("target"),
        F.substr(target.authority, F.lit(3)).alias("netloc"),
        path.otherwise(target.path).alias("path"),
    )
    return (
        links.withColumn("_href", split_url("href"))
        .withColumn("_target", F.array(*resolve_url(base_url, href)))
        .withColumn(
            "_path",
            F.when(
                has_own_path(base_url, href), remove_dot_segments(merged_path)
            ).otherwise(merged_path),
        )
        .select(
            *links.columns,
            expand_struct_once(F.when(is_valid_authority(target.authority), url_parts)),
        )
        .drop("_base")
    )


def build_link_table(fetches: DataFrame) -> DataFrame:
    """Return the resolvable links of all current pages."""
    pages = get_current_pages(fetches, with_links=True).select("url", *LINK_COLUMNS)
    return resolve_links(pages).filter(F.col("target").isNotNull())
