"""Fetch a DataFrame of URLs over HTTP. Request failures are recorded as rows and never fail the job."""

import string
import time
import urllib.request
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.operators.pages import FETCH_ORDER, decode_pages, prefilter_fetches
from rosterloom.primitives.keyed import last_per_key
from rosterloom.primitives.scratch import materialize

_RESPONSE_SCHEMA = (
    "url string, host string, fetched_at timestamp, http_status int, content_type string, "
    "body binary, error_text string, elapsed_ms int"
)
_HOST_PATTERN = r"(?i)\A\s*+https?://(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]++)"
# A task flushes its buffered rows to Spark once their response bodies total this many bytes.
FLUSH_BYTES = 32 << 20
DEFAULT_HEADERS = {"User-Agent": "rosterloom"}


class Response(NamedTuple):
    status: int
    content_type: str | None
    body: bytes | None


# Takes a URL and returns its response, or raises if none is received.
Transport = Callable[[str], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Fetches a single page over HTTP or HTTPS. Follows redirects and does not retry.

    Other URL schemes are unsupported, so a link on a crawled page cannot trigger a local file read.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 10
    max_redirects: int = 30

    def __call__(self, url: str) -> Response:
        encoded_url = quote(url.lstrip(), safe=string.punctuation)
        request = urllib.request.Request(
            encoded_url, headers={**DEFAULT_HEADERS, **self.headers}
        )
        try:
            response = self._opener().open(request, timeout=self.timeout_seconds)
        except HTTPError as http_error:
            if http_error.code < 400:
                raise
            response = http_error
        with response:
            return Response(
                response.status, response.headers.get("Content-Type"), response.read()
            )

    def _opener(self) -> urllib.request.OpenerDirector:
        redirect_handler = urllib.request.HTTPRedirectHandler()
        redirect_handler.max_redirections = self.max_redirects
        opener = urllib.request.OpenerDirector()
        for handler in (
            urllib.request.ProxyHandler(),
            urllib.request.HTTPHandler(),
            urllib.request.HTTPSHandler(),
            urllib.request.UnknownHandler(),
            urllib.request.HTTPDefaultErrorHandler(),
            urllib.request.HTTPErrorProcessor(),
            redirect_handler,
        ):
            opener.add_handler(handler)
        return opener


@dataclass(frozen=True)
class Fetcher:
    """Distributes requests across ``tasks`` Spark tasks with ``threads`` threads each.

    Each host's URLs are hashed into ``connections_per_host`` lanes (queues processed sequentially).
    This spreads a large host across several tasks and also caps concurrent requests to it.
    """

    transport: Transport = field(default_factory=HttpTransport)
    tasks: int | None = None
    threads: int = 16
    connections_per_host: int = 8

    def prepared_for(self, urls: DataFrame) -> "Fetcher":
        """Return a fetcher for repeated fetches of subsets of ``urls``. Live fetching needs no setup."""
        return self

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one fetch log row, without ``fetch_id``, for each distinct ``url``.

        Every action on the result sends the requests again, so write it out before using it.
        """
        host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
        lane_key = F.xxhash64(
            host, F.pmod(F.xxhash64("url"), F.lit(self.connections_per_host))
        )
        num_partitions = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        return decode_pages(
            urls.select("url", host.alias("host"), lane_key.alias("lane"))
            .distinct()
            .repartition(num_partitions, "lane")
            .sortWithinPartitions(F.hash("url"))
            .mapInPandas(
                partial(_fetch_partition, self.transport, self.threads),
                _RESPONSE_SCHEMA,
            )
        )


@dataclass(frozen=True)
class RecordedFetcher:
    """Replays a run by serving the latest fetch of each URL from an existing fetch log."""

    fetches: DataFrame

    def prepared_for(self, urls: DataFrame) -> "RecordedFetcher":
        """Return a fetcher for repeated fetches of subsets of ``urls``, scanning the log only once."""
        filtered_fetches = prefilter_fetches(self.fetches, urls, "url")
        return RecordedFetcher(
            materialize(last_per_key(filtered_fetches, ["url"], FETCH_ORDER))
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return rows as ``Fetcher.fetch`` does. A URL missing from the log yields a failed fetch."""
        latest_fetches = last_per_key(
            prefilter_fetches(self.fetches, urls, "url"), ["url"], FETCH_ORDER
        )
        error_text = F.when(F.col("fetch_id").isNull(), "never recorded").otherwise(
            F.col("error_text")
        )
        responses = urls.select("url").distinct().join(latest_fetches, "url", "left")
        return responses.withColumns(
            {"error_text": error_text, "fetched_at": F.now()}
        ).drop("fetch_id")


def _fetch_partition(
    transport: Transport, threads: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lanes = deque(
            deque(zip(lane["url"], lane["host"])) for _, lane in batch.groupby("lane")
        )
        rows, buffered_bytes = [], 0
        for row in _fetch_concurrently(lanes, partial(_fetch_url, transport), threads):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes + len(row["body"] or b"")
            ) >= FLUSH_BYTES:
                yield pd.DataFrame(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pd.DataFrame(rows)


def _fetch_concurrently(
    lanes: deque[deque], fetch_fn: Callable[..., dict], threads: int
) -> Iterator[dict]:
    """Yield results as they complete, with at most one request in flight per lane and none queued in the pool."""
    with ThreadPoolExecutor(threads) as pool:
        in_flight = {}
        while lanes or in_flight:
            while lanes and len(in_flight) < threads:
                lane = lanes.popleft()
                in_flight[pool.submit(fetch_fn, *lane.popleft())] = lane
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                if lane := in_flight.pop(future):
                    lanes.append(lane)
                yield future.result()


def _fetch_url(transport: Transport, url: str, host: str | None) -> dict:
    row = {"url": url, "host": host, "fetched_at": datetime.now(UTC)}
    start_time = time.monotonic()
    try:
        result = (*transport(url), None)
    except Exception as error:
        result = (None, None, None, str(error) or type(error).__name__)
    row |= zip(("http_status", "content_type", "body", "error_text"), result)
    return row | {"elapsed_ms": round(1000 * (time.monotonic() - start_time))}
