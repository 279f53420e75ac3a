"""Fetch a DataFrame of URLs in parallel on the executors.

The functions that run in tasks are closures. They are serialized by value, so this package does not
need to be installed on the executors.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes a request (a row of the URL table) and returns the status code and body. Any exception it
# raises is treated as no response.
Fetcher = Callable[[Mapping[str, Any]], tuple[int, str | None]]

RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Response bodies can be large, so tasks yield them in small batches.
RESPONSES_PER_BATCH = 256

_RESPONSE_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def http_fetcher(
    timeout: float = 30, max_attempts: int = 3, pause: float = 1
) -> Fetcher:
    """Return an HTTP GET fetcher that retries connection and transient errors with exponential backoff."""

    def get(url: str) -> tuple[int, str]:
        if not url.lower().startswith(("http://", "https://")):
            raise urllib.error.URLError(f"not an HTTP URL: {url}")
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )

    def fetch_with_retries(request: Mapping[str, Any]) -> tuple[int, str]:
        for attempt in range(max_attempts - 1):
            try:
                status, body = get(request["url"])
                if status not in RETRYABLE_STATUSES:
                    return status, body
            except (OSError, HTTPException):
                pass
            time.sleep(pause * 2**attempt)
        return get(request["url"])

    return fetch_with_retries


def fetch_all(
    requests: DataFrame, fetch: Fetcher, threads_per_task: int = 8
) -> DataFrame:
    """Return one response row per request. `requests` must have `feed`, `url` and any columns `fetch` needs.

    A request with no response gets a null status and body, and does not fail the others.
    Every action on the result repeats the requests, so write it out immediately.
    """

    def fetch_response(request: Mapping[str, Any]) -> dict[str, Any]:
        try:
            status, body = fetch(request)
        except Exception:
            status, body = None, None
        now = datetime.now(timezone.utc)
        return {**request, "fetched_at": now, "http_status": status, "body": body}

    def fetch_batches(batches):
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, RESPONSES_PER_BATCH).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(fetch_response, chunk)), _RESPONSE_SCHEMA
                    )

    # The URL table is tiny relative to the cost of fetching it, so its size must not determine parallelism.
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(num_partitions, "url").mapInArrow(
        fetch_batches,
        "feed string, url string, fetched_at timestamp, http_status int, body string",
    )
