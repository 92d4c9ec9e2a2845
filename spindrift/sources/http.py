"""Fetch a DataFrame of URLs on the executors."""

from __future__ import annotations

import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds, returns the status and body, and raises `OSError` if
# no response is received.
Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET `url` and return the status and body, including for HTTP error responses."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        # A file: URL, such as a local mirror, has no HTTP status.
        return response.status or 200, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Client:
    """Distributed HTTP client limited to `tasks` * `connections` concurrent requests."""

    transport: Transport = http_get
    timeout_seconds: float = 15
    tasks: int = 8
    connections: int = 4

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Replace each row's `url` with `http_status` and `body`, both null if there is no response.

        Each evaluation resends the requests and may get different responses, so materialize first.
        """
        passthrough_fields = [field for field in requests.schema if field.name != "url"]
        schema = (
            StructType(passthrough_fields)
            .add("http_status", IntegerType())
            .add("body", StringType())
        )
        return requests.repartition(self.tasks, "url").mapInArrow(
            self._fetch_batches, schema
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Bodies are much larger than URLs, so fetch in small chunks to limit memory use.
        chunk_size = 16 * self.connections
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    statuses, bodies = zip(
                        *pool.map(self._request, chunk["url"].to_pylist())
                    )
                    yield (
                        chunk.drop_columns("url")
                        .append_column("http_status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                    )

    def _request(self, url: str) -> tuple[int | None, str | None]:
        try:
            return self.transport(url, self.timeout_seconds)
        except (OSError, http.client.HTTPException):
            return None, None
