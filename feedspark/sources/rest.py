"""REST sources: fetch many API requests in parallel and land the raw responses.

A request frame has one row per call (``request_id``, ``url``, ``params``,
optional ``headers`` and ``body``).  ``rest_scan`` spreads the rows over
partitions and runs the calls with ``mapInArrow``; the partition count caps
concurrency against the remote service, and answers leave the worker in batches
of bounded size.  The result is a response frame
(``request_id, fetched_at, url, params, status, body, error``) that should be
landed to storage at once: Spark may run a stage again after a lost executor,
and parsing from the landed copy never calls the service twice.

Credentials never enter a column: the HTTP transport adds them at call time
from environment variables named by the caller, and strips query strings from
error text.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.functions.batches import with_results
from feedspark.operators.trends import build_request_body
from feedspark.session import ship_package

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

RESPONSE_ARROW = pa.schema(
    [
        ("request_id", pa.int64()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("url", pa.string()),
        ("params", pa.map_(pa.string(), pa.string())),
        ("status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)

_QUERY = re.compile(r"\?[^\s'\"]*")


def scrub(text: str) -> str:
    """Remove query strings (which may carry keys) from error text."""
    return _QUERY.sub("?…", text)


def secret(variable: str) -> str:
    """Value of an environment variable that holds a credential; it must be set."""
    if variable not in os.environ:
        raise RuntimeError(f"set the environment variable {variable}")
    return os.environ[variable]


@dataclass(frozen=True)
class HttpTransport:
    """Live HTTP calls with a timeout, bounded retries and a per-task pace.

    ``secret_params`` and ``secret_headers`` map a parameter or header name to
    the *environment variable* holding its value on the executors.
    """

    method: str = "GET"
    timeout: float = 30.0
    retries: int = 3
    backoff: float = 1.0
    min_interval: float = 0.0
    secret_params: dict = field(default_factory=dict)
    secret_headers: dict = field(default_factory=dict)
    retry_statuses: tuple = (429, 500, 502, 503, 504)

    def __call__(self, request: dict) -> tuple[int | None, str | None, str | None]:
        params = dict(request.get("params") or {})
        params.update({k: secret(v) for k, v in self.secret_params.items()})
        headers = dict(request.get("headers") or {})
        headers.update({k: secret(v) for k, v in self.secret_headers.items()})
        url = request["url"]
        if params:
            url = f"{url}?{urllib.parse.urlencode(params)}"
        data = request.get("body")
        payload = data.encode("utf-8") if isinstance(data, str) else None
        error = None
        for attempt in range(self.retries + 1):
            if self.min_interval:
                time.sleep(self.min_interval)
            try:
                req = urllib.request.Request(url, data=payload, headers=headers, method=self.method)
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as exc:
                status, text = exc.code, exc.read().decode("utf-8", errors="replace")
                if status not in self.retry_statuses or attempt == self.retries:
                    return status, text, None
            except (urllib.error.URLError, http.client.HTTPException, OSError) as exc:
                error = scrub(str(exc))
                if attempt == self.retries:
                    return None, None, error
            time.sleep(self.backoff * (2**attempt))
        return None, None, error


@dataclass(frozen=True)
class RecordedTransport:
    """Replays answers recorded in the request rows themselves.

    Each request row carries ``recorded_status``, ``recorded_body`` and
    ``recorded_error``; the transport returns them as the call's result.  It
    lets the fetch run end to end, partitioned like live traffic, without a
    network.
    """

    def __call__(self, request: dict) -> tuple[int | None, str | None, str | None]:
        status = request.get("recorded_status")
        return None if status is None else int(status), request.get("recorded_body"), request.get("recorded_error")


def _fetcher(transport):
    def answer(row: pa.RecordBatch) -> tuple:
        request = row.to_pylist(maps_as_pydicts="strict")[0]
        status, body, error = transport(request)
        params = request.get("params")
        called = _dt.datetime.now(_dt.timezone.utc)
        return request["request_id"], called, request["url"], None if params is None else list(params.items()), status, body, error

    def fetch(batches):
        for batch in batches:
            yield from with_results(batch, 0, (answer(batch.slice(k, 1)) for k in range(batch.num_rows)), RESPONSE_ARROW)

    return fetch


def rest_scan(requests: DataFrame, transport, partitions: int | None = None) -> DataFrame:
    """Run every request row through ``transport`` on the executors; returns a response frame.

    ``partitions`` sets how many calls run at once across the cluster.
    """
    ship_package(requests.sparkSession)
    rows = requests
    if "params" not in rows.columns:
        rows = rows.withColumn("params", F.lit(None).cast("map<string,string>"))
    if partitions:
        rows = rows.repartition(partitions)
    return rows.mapInArrow(_fetcher(transport), RESPONSE_SCHEMA)


def rest_get_scan(requests: DataFrame, transport=None, partitions: int | None = None) -> DataFrame:
    """GET every request (url plus query parameters)."""
    return rest_scan(requests, transport or HttpTransport(method="GET"), partitions)


def rest_post_scan(requests: DataFrame, transport=None, partitions: int | None = None) -> DataFrame:
    """POST every request's JSON ``body``."""
    return rest_scan(requests, transport or HttpTransport(method="POST"), partitions)


def air_page_requests(plan: DataFrame, url: str) -> DataFrame:
    """GET requests of the air feed from a page plan (sidoName, page_no, num_rows)."""
    return plan.select(
        F.xxhash64("sidoName", "page_no", "num_rows").alias("request_id"),
        F.lit(url).alias("url"),
        F.create_map(
            F.lit("returnType"), F.lit("json"),
            F.lit("numOfRows"), F.col("num_rows").cast("string"),
            F.lit("pageNo"), F.col("page_no").cast("string"),
            F.lit("sidoName"), F.col("sidoName"),
        ).alias("params"),
    )


def trend_post_requests(specs: DataFrame, url: str) -> DataFrame:
    """POST requests of the trend service, one JSON body per spec row."""
    bodies = build_request_body(specs)
    return bodies.select(
        "request_id",
        F.lit(url).alias("url"),
        F.create_map(F.lit("Content-Type"), F.lit("application/json")).alias("headers"),
        "body",
    )


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Append fetched responses to the landing table and return it as read back."""
    responses.write.mode("append").parquet(path)
    return responses.sparkSession.read.parquet(path)

