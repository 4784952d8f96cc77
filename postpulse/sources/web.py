"""HTTP client for calling web services, such as the scraper and geocoder, from executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.times import to_utc_time

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body.

    The body is None for an HTTP error status. Both are None on a timeout or connection failure.
    """
    request = Request(url)
    for name, value in headers.items():
        # Do not forward headers on redirect, which could leak credentials to another host.
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status or HTTPStatus.OK.value, response.read().decode(
                errors="replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Service:
    """A rate-limited HTTP endpoint whose ``url`` has a ``{}`` placeholder for the request key.

    ``requests_per_second`` is the total limit across all ``connections``. Put credentials in
    ``headers``, since the URL appears in query plans.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 1
    requests_per_second: float = 1.0
    timeout_seconds: float = 60.0

    def fetch(self, rows: DataFrame, key: str) -> DataFrame:
        """Request each row's ``key`` and add ``http_status``, ``body`` and ``fetched_at`` columns.

        A failed request does not fail the task. Every action on the result resends the requests,
        so materialize it first.
        """
        headers = dict(self.headers)
        timeout = self.timeout_seconds
        interval = self.connections / self.requests_per_second

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_request_at = time.monotonic()
            for batch in batches:
                for row_index, url in enumerate(batch["_url"].to_pylist()):
                    time.sleep(max(next_request_at - time.monotonic(), 0))
                    next_request_at = time.monotonic() + interval
                    status, body = get(url, headers, timeout)
                    response_row = batch.slice(row_index, 1)
                    response_row = response_row.append_column(
                        "http_status", pa.array([status], pa.int32())
                    )
                    yield response_row.append_column(
                        "body", pa.array([body], batch["_url"].type)
                    )

        encoded_key = F.replace(F.url_encode(key), F.lit("+"), F.lit("%20"))
        requests = rows.withColumn(
            "_url", F.replace(F.lit(self.url), F.lit("{}"), encoded_key)
        )
        response_schema = schemas.record(
            requests.schema, http_status=schemas.INT, body=schemas.TEXT
        )
        responses = requests.repartition(self.connections).mapInArrow(
            fetch_partition, response_schema
        )
        return responses.drop("_url").withColumn(
            "fetched_at", to_utc_time(F.current_timestamp())
        )
