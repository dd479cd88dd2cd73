"""Poll partners' paginated event APIs from saved watermarks and land the raw pages.

A poll requests each page of the time span that starts at a partner's watermark, and the last page
provides the next watermark. Only complete spans are landed. If a request exhausts its retries or
gets a non-retryable error, polling stops for that partner and the next poll retries the span. Each
request depends on the previous one, so requests are sequential per partner and parallel across
partners.
"""

import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched, count, groupby
from operator import itemgetter
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.operators.dedupe import get_first_per_key
from feedgate.operators.joins import lookup
from feedgate.operators.unions import union_all
from feedgate.runs import Run, run_concurrently
from feedgate.sources.landed import SCHEMAS
from feedgate.storage.paths import join_path
from feedgate.storage.scratch import materialize
from feedgate.storage.tables import UpsertTable, Table

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ATTEMPTS = 4
# HTTP status codes that trigger a retry. None means no usable response was received.
_RETRYABLE_STATUS_CODES = (None, 408, 429, 500, 502, 503, 504)
_SPAN_KEYS = ["partner_id", "span_start"]
_REQUEST_KEYS = [*_SPAN_KEYS, "page", "attempt"]
_RESPONSES_PER_BATCH = 64

Batches = Iterator[pa.RecordBatch]


def http_get(url: str) -> tuple[Mapping[str, str], str]:
    """Send a GET request and return the response headers and body."""
    with urlopen(url, timeout=30) as response:
        return response.headers, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpApi:
    """Client for a live API that returns JSON Lines with `Span-End` and `Has-More` headers.

    `url_template` is formatted with `partner_id`, `page` (1-based) and the datetime `span_start`,
    e.g. `.../{partner_id}/events?after={span_start:%Y-%m-%dT%H:%M:%SZ}&page={page}`. Pass a custom
    `fetch` to add authentication. `connections` limits the number of concurrent requests.
    """

    url_template: str
    fetch: Callable[[str], tuple[Mapping[str, str], str]] = http_get
    max_attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 0.5
    connections: int = 8

    def exchange(self, starts: DataFrame, until: datetime | None) -> DataFrame:
        """Poll from each partner's `span_start` and return every request with its response."""
        fetch_page = partial(
            _fetch_page, self.url_template, self.fetch, self.first_pause_seconds
        )
        poll = partial(
            _poll_live_api, fetch_page, _build_polling_policy(self.max_attempts, until)
        )
        partners = starts.repartition(self.connections, "partner_id")
        return partners.mapInArrow(poll, SCHEMAS["api_responses"])


@dataclass(frozen=True)
class RecordedApi:
    """Client that replays a table of recorded responses. Unrecorded requests get no response."""

    responses: DataFrame
    max_attempts: int = MAX_ATTEMPTS

    def exchange(self, starts: DataFrame, until: datetime | None) -> DataFrame:
        """Poll like `HttpApi.exchange` using only response metadata, then join the bodies back."""
        metadata = union_all([starts, self.responses.drop("body")]).repartition(
            "partner_id"
        )
        ordered = metadata.sortWithinPartitions(
            "partner_id", F.isnotnull("page"), *_REQUEST_KEYS[1:]
        )
        poll = partial(
            _poll_recorded_api, _build_polling_policy(self.max_attempts, until)
        )
        replayed = ordered.mapInArrow(poll, SCHEMAS["api_responses"]).drop("body")
        bodies = get_first_per_key(
            self.responses.select(*_REQUEST_KEYS, "body"), _REQUEST_KEYS, ["attempt"]
        )
        return replayed.join(bodies, _REQUEST_KEYS, "left")


class ApiPollResult:
    """Polling output tables: landed `pages`, per-attempt `failures` and partner `watermarks`."""

    def __init__(self, spark: SparkSession, root: str):
        self.pages = Table(spark, join_path(root, "pages"))
        self.failures = Table(spark, join_path(root, "failures"))
        self.watermarks = UpsertTable(
            spark, join_path(root, "watermarks"), ["partner_id"], [F.desc("watermark")]
        )

    def poll(
        self,
        api: HttpApi | RecordedApi,
        partners: DataFrame,
        until: datetime | None = None,
    ) -> None:
        """Poll each partner and land the spans that start before `until`.

        `partners` provides each `partner_id` and its initial `watermark`. A span that doesn't end
        after its start is still open and isn't landed. Watermarks are committed last.
        """
        starts = partners.select("partner_id", "watermark")
        if self.watermarks.exists():
            starts = starts.unionByName(
                self.watermarks.read().join(partners, "partner_id", "semi")
            )
        starts = starts.groupBy("partner_id").agg(
            F.max("watermark").alias("span_start")
        )
        # Requests have side effects, so materialize the responses before any downstream use.
        responses = materialize(api.exchange(starts, until), "api_responses")

        is_ok = F.col("status_code").eqNullSafe(HTTPStatus.OK.value)
        is_last_page = ~F.col("has_more").eqNullSafe(True)
        spans = responses.where(
            is_ok & is_last_page & (F.col("span_end") > F.col("span_start"))
        )
        pages = lookup(
            responses.where(is_ok), spans.select(_SPAN_KEYS), _SPAN_KEYS, "left_semi"
        )
        failures = responses.where(~is_ok).select(*_REQUEST_KEYS, "status_code")
        run_concurrently(
            partners.sparkSession,
            lambda: self.failures.append(Run().stamp(failures)),
            lambda: self.pages.replace_where(spans.select(_SPAN_KEYS), pages),
        )
        self.watermarks.upsert(
            spans.select("partner_id", F.col("span_end").alias("watermark"))
        )

    def lines(self) -> DataFrame:
        """Split landed pages into lines, numbered from 1 per page. Only LF terminates a line."""
        body = F.col("body")
        parts = F.split(body, "\n")
        lines = F.slice(parts, 1, F.size(parts) - body.endswith("\n").cast("int"))
        return (
            self.pages.read()
            .where(body != "")
            .select(
                *_SPAN_KEYS, "page", F.posexplode(lines).alias("line_number", "line")
            )
            .withColumn("line_number", F.col("line_number").cast("bigint") + 1)
        )


@dataclass(frozen=True)
class _PollingPolicy:
    """Retry limit, cutoff time and response schema for a polling task."""

    max_attempts: int
    until: datetime | None
    schema: pa.Schema

    def poll(self, ask: Callable[[dict], dict], start: dict) -> Iterator[dict]:
        """Poll one partner by calling `ask`, yielding each request merged with its response."""
        watermark = start["span_start"]
        while self.until is None or watermark < self.until:
            span = {
                "partner_id": start["partner_id"],
                "span_start": watermark.astimezone(UTC),
            }
            for page in count(1):
                for attempt in range(1, self.max_attempts + 1):
                    request = {**span, "page": page, "attempt": attempt}
                    yield (response := {**ask(request), **request})
                    if response.get("status_code") not in _RETRYABLE_STATUS_CODES:
                        break
                if response.get("status_code") != HTTPStatus.OK:
                    return
                if not response["has_more"]:
                    break
            if not response["span_end"] or response["span_end"] <= watermark:
                return
            watermark = response["span_end"]

    def as_batches(self, responses: Iterable[dict]) -> Batches:
        for rows in batched(responses, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def as_rows(self, batches: Batches) -> Iterator[dict]:
        """Yield rows as dicts, with timestamps in UTC to avoid ambiguous local times."""
        for batch in batches:
            utc_schema = pa.schema(map(self.schema.field, batch.schema.names))
            yield from batch.cast(utc_schema).to_pylist()


def _build_polling_policy(max_attempts: int, until: datetime | None) -> _PollingPolicy:
    schema = StructType.fromDDL(SCHEMAS["api_responses"])
    return _PollingPolicy(max_attempts, until, to_arrow_schema(schema))


def _fetch_page(
    url_template: str, fetch: Callable, first_pause: float, request: dict
) -> dict:
    if request["attempt"] > 1:
        time.sleep(first_pause * 2 ** (request["attempt"] - 2))
    try:
        headers, body = fetch(url_template.format(**request))
        span_end = datetime.fromisoformat(headers.get("Span-End", "")).astimezone(UTC)
    except HTTPError as error:
        return {"status_code": error.code}
    except (OSError, HTTPException, ValueError):
        return {}
    has_more = headers.get("Has-More") == "true"
    return {
        "status_code": HTTPStatus.OK,
        "span_end": span_end,
        "has_more": has_more,
        "body": body,
    }


def _poll_live_api(
    ask: Callable[[dict], dict], rules: _PollingPolicy, starts: Batches
) -> Batches:
    partners = rules.as_rows(starts)
    return rules.as_batches(row for start in partners for row in rules.poll(ask, start))


def _poll_recorded_api(rules: _PollingPolicy, batches: Batches) -> Batches:
    """Replay polls. Expects each partner's start row first, then its responses in request order."""
    request_key = itemgetter(*_REQUEST_KEYS)

    def replay(recorded: Iterator[dict]) -> Iterator[dict]:
        start, next_row = next(recorded), next(recorded, None)

        def get_recorded_response(request: dict) -> dict:
            nonlocal next_row
            while next_row and request_key(next_row) < request_key(request):
                next_row = next(recorded, None)
            return (
                next_row
                if next_row and request_key(next_row) == request_key(request)
                else {}
            )

        if start["page"] is None:
            yield from rules.poll(get_recorded_response, start)

    partner_groups = groupby(rules.as_rows(batches), itemgetter("partner_id"))
    return rules.as_batches(
        row for _, recorded in partner_groups for row in replay(recorded)
    )
