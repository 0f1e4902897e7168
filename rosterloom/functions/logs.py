"""Expressions that classify logged fetches and model calls and truncate their timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterloom.functions.text import map_first_matching_term

# Substrings of a lowercased error message that indicate an exhausted quota, in priority order.
QUOTA_MARKERS = ("429", "quota", "resource exhausted")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def is_http_error_status() -> Column:
    """Return whether a fetch has a 4xx or 5xx HTTP status. Never null."""
    return F.coalesce("http_status", F.lit(0)).between(400, 599)


def fetch_failed() -> Column:
    """Return whether a fetch has an error message or an HTTP error status. Never null."""
    return F.col("error_text").isNotNull() | is_http_error_status()


def is_successful_call() -> Column:
    """Return whether a model call produced a readable, possibly empty, response. Never null."""
    return F.col("error_text").isNull() & F.col("response").isNotNull()


def find_quota_marker() -> Column:
    """Return the highest-priority quota marker in a call's error message, or null if there is none."""
    return map_first_matching_term(
        F.lower("error_text"), {marker: marker for marker in QUOTA_MARKERS}
    )


def is_quota_error() -> Column:
    """Return whether a model call failed because the quota was exhausted. Never null."""
    return find_quota_marker().isNotNull()


def is_other_error() -> Column:
    """Return whether a call failed with a non-quota error, so a fallback model may succeed. Never null."""
    return F.col("error_text").isNotNull() & ~is_quota_error()


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 24 * MICROS_PER_HOUR
    return F.date_from_unix_date(
        (_floor_micros(timestamp, micros_per_day) / micros_per_day).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))
