"""Execute a DataFrame of requests to remote services in parallel on the executors."""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Takes a request row and, for paginated requests, a page number; returns the response body.
Client = Callable[[dict, int | None], bytes]

RESPONSE_SCHEMA = "request_id string, page_no int, body binary, error string"
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "request_id": pa.string(),
        "page_no": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)

# Buffered responses are flushed to Spark once their bodies total this many bytes.
BATCH_BYTES = 1 << 22

# Pickle this module by value so the executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HttpClient:
    """Sends GET requests to ``base_url/resource?params``. Tokens go in ``headers`` and are never stored."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 100
    page_size: int = 1000

    def __call__(self, request: dict, page_no: int | None) -> bytes:
        params = {name: value for name, value in request["params"] if value is not None}
        if page_no is not None:
            params |= {"limit": self.page_size, "offset": page_no * self.page_size}
        url = f"{self.base_url.rstrip('/')}/{request['resource']}?{urlencode(params)}"
        http_request = urllib.request.Request(url, headers=dict(self.headers))
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return response.read()


@dataclass(frozen=True)
class Fetcher:
    """Executes requests through a client, with at most ``connections`` running concurrently.

    Transient failures are retried with exponential backoff. A persistent failure produces a
    response with an ``error`` instead of failing the job. Requests are read-only, so Spark can
    safely rerun a task.
    """

    client: Client
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch responses for rows of ``request_id``, ``resource``, ``params`` and ``is_paged``."""
        partitioned_df = requests.repartition(self.connections, "request_id")
        return partitioned_df.mapInArrow(self._fetch_partition, RESPONSE_SCHEMA)

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        responses, buffered_bytes = [], 0
        for request in (row for batch in batches for row in batch.to_pylist()):
            for response in self._pages(request):
                responses.append(response)
                buffered_bytes += len(response["body"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(responses, _ARROW_RESPONSE_SCHEMA)
                    responses, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(responses, _ARROW_RESPONSE_SCHEMA)

    def _pages(self, request: dict) -> Iterator[dict]:
        """Yield a single response or, if paginated, each page through the first with no records."""
        request_id = request["request_id"]
        for page_no in count() if request["is_paged"] else [None]:
            body, error = self._ask(request, page_no)
            yield {
                "request_id": request_id,
                "page_no": page_no,
                "body": body,
                "error": error,
            }
            if page_no is None or not _has_records(body):
                return

    def _ask(
        self, request: dict, page_no: int | None
    ) -> tuple[bytes | None, str | None]:
        for attempt in count(1):
            try:
                return self.client(request, page_no), None
            except (OSError, HTTPException) as error:
                is_permanent = (
                    isinstance(error, HTTPError)
                    and error.code not in RETRYABLE_STATUS_CODES
                )
                if is_permanent or attempt >= self.attempts:
                    return None, str(error)
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))


def _has_records(body: bytes | None) -> bool:
    """Return whether a page has records. Error objects and truncated pages count as empty."""
    try:
        page = json.loads(body or b"")
    except ValueError:
        return False
    return isinstance(page, list) and any(isinstance(record, dict) for record in page)
