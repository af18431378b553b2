"""Distributed fetching of planned API requests through an injected transport.

The request plan is a DataFrame (pages from ``pages.page_plan`` or keyed range
requests); ``mapInPandas`` sends each partition's requests through the
transport, so the number of partitions bounds how many requests run at once
and the transport's pause bounds each task's rate. Every response is kept as a
row (status and body), whatever its status. A request that gets no response at
all leaves a row with the ``error`` and no status. A crawl run with such a
request is broken off: none of its pages land, while other runs do.

A transport is any picklable callable ``(request: dict) -> (status, body)``;
``HttpTransport`` is the plain HTTP one, ``replayed`` answers from recorded
responses, tests pass their own.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.session import stored

Transport = Callable[[dict], tuple[int, str | None]]

RESPONSE_FIELDS = [T.StructField("status_code", T.IntegerType()),
                   T.StructField("body", T.StringType()),
                   T.StructField("error", T.StringType()),
                   T.StructField("fetched_at", T.TimestampType())]


# Responses that a task holds before it hands them on.
HELD_RESPONSES = 100

# Columns of a request that carry its recorded response.
RECORDED = ("recorded_status", "recorded_body")


class HttpTransport:
    """GET ``base_url`` with the request's parameters; a pause follows each call."""

    def __init__(self, base_url: str, params: Callable[[dict], dict],
                 headers: dict[str, str] | None = None, pause_seconds: float = 0.1,
                 timeout_seconds: float = 30.0):
        self.base_url = base_url
        self.params = params
        self.headers = headers or {}
        self.pause_seconds = pause_seconds
        self.timeout_seconds = timeout_seconds

    def __call__(self, request: dict) -> tuple[int, str | None]:
        url = f"{self.base_url}?{urllib.parse.urlencode(self.params(request))}"
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        finally:
            time.sleep(self.pause_seconds)


def catalogue_params(limit: int = 24) -> Callable[[dict], dict]:
    """Query parameters of a catalogue listing page for a (kind, category, page) request."""
    def params(request: dict) -> dict:
        return {"category": request["category"], "limit": limit, "page": request["page"]}
    return params


def series_params(request: dict) -> dict:
    """Query parameters of a keyed range request."""
    return {"dataset": request["dataset"], "data_id": request["data_id"],
            "start_date": str(request["start_date"]), "end_date": str(request["end_date"])}


def fetch(requests: DataFrame, transport: Transport, partitions: int) -> DataFrame:
    """Send every request row through ``transport``; one response row per request.

    Output: the request columns (without those of a recorded response) plus
    ``status_code``, ``body``, ``error`` and ``fetched_at``. ``partitions`` is
    the number of concurrent fetching tasks. Every evaluation sends the requests
    again, so store the result before using it.
    """
    kept = [f for f in requests.schema.fields if f.name not in RECORDED]
    schema = T.StructType(kept + RESPONSE_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[at:at + HELD_RESPONSES] for whole in batches for at in range(0, len(whole), HELD_RESPONSES)):
            answers = []
            for request in batch.to_dict("records"):
                try:
                    answers.append((*transport(request), None, dt.datetime.now(dt.timezone.utc)))
                except OSError as broken:  # no response; HTTP errors are responses
                    answers.append((None, None, type(broken).__name__, dt.datetime.now(dt.timezone.utc)))
            out = batch[[f.name for f in kept]].copy()
            statuses, out["body"], out["error"], out["fetched_at"] = zip(*answers)
            out["status_code"] = pd.array(statuses, dtype="Int32")
            yield out[schema.names]

    return requests.repartition(max(1, partitions)).mapInPandas(run, schema)


def with_recordings(plan: DataFrame, recordings: DataFrame) -> DataFrame:
    """Each planned page with its recorded response, the first one if there are several, for ``replayed``."""
    response = F.struct("status_code", "body")
    first = recordings.groupBy("run_id", "page").agg(F.min_by(response, "response_id").alias("response"))
    return (plan.join(first, ["run_id", "page"], "left")
            .select(*plan.columns, F.col("response.status_code").alias(RECORDED[0]), F.col("response.body").alias(RECORDED[1])))


def replayed(request: dict) -> tuple[int, str | None]:
    """Answer a request from its recorded response; without one the connection counts as broken."""
    status = request[RECORDED[0]]
    if pd.isna(status):
        raise ConnectionError(f"no recorded response for page {request['page']} of run {request['run_id']}")
    return int(status), request[RECORDED[1]]


def paged_scan(requests: DataFrame, transport: Transport, partitions: int) -> DataFrame:
    """Fetch every planned page of ``requests`` (run_id, kind, category, page and what the transport needs).

    The responses are stored once and read back. ``broken`` tells whether the
    page's run was broken off, and ``captured_at`` is the time of the run's first
    response.
    """
    responses = stored(fetch(requests, transport, partitions), "responses")
    runs = responses.groupBy("run_id").agg(F.min("fetched_at").alias("captured_at"),
                                           F.max(F.col("error").isNotNull()).alias("broken"))
    return responses.join(runs, "run_id")
