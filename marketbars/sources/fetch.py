"""Execute a DataFrame of requests with a caller-supplied fetch function, producing one row per call.

A *lane* corresponds to one credential. The vendor rate-limits each credential, so a lane's requests run
sequentially in one task, while lanes run in parallel. Responses are streamed as they arrive. Write the result
once and read it back: every action on the DataFrame calls the vendor again.
"""

import json
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.functions.numbers import JSON_NUMBER
from marketbars.functions.text import CREDENTIAL_PARAMETER, QUERY_STRING

CALL_DDL = (
    "page_no int, attempt int, cursor_url string, http_status int, body string, error string, "
    "response_id bigint, retryable boolean, looped boolean, received_at timestamp"
)
SKIPPED_CHUNK_ERROR = "not asked for, because an earlier chunk had failed"
# Flush buffered rows to Spark once they reach roughly this many characters.
_BATCH_CHARS = 8_000_000


class FetchRequest(NamedTuple):
    """The input to a fetch function: a URL and the request row it belongs to."""

    url: str
    request: dict
    page_no: int
    attempt: int


class FetchResponse(NamedTuple):
    """The result of a fetch function. Transport errors are raised instead."""

    http_status: int | None
    body: str | None = None
    error: str | None = None
    response_id: int | None = None


FetchFunction = Callable[[FetchRequest], FetchResponse]

# Extracts the next-page URL, if any, from an HTTP 200 body. Raises ValueError if the body is malformed.
NextLinkParser = Callable[[str], str | None]

# How to handle a pagination loop: record an error, stop paginating, or follow the repeated link anyway.
LoopPolicy = Literal["fail", "stop", "follow"]


@dataclass(frozen=True)
class Pacing:
    """Rate-limit and retry settings: maximum attempts per page, and seconds to wait after a call and before a retry."""

    call_gap: float = 12.0
    retry_gap: float = 15.0
    attempts: int = 3
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.attempts < 1 or min(self.call_gap, self.retry_gap) < 0:
            raise ValueError(
                "a page needs at least one attempt, and waits cannot be negative"
            )


NO_DELAY_PACING = Pacing(call_gap=0, retry_gap=0)


class JobGrouping(NamedTuple):
    """Groups requests by `key` into all-or-nothing jobs that run in `order` and stop if `is_refusal` flags a body."""

    key: Sequence[str]
    order: str
    is_refusal: Callable[[str], bool]


def fetch_pages(
    requests: DataFrame,
    fetch: FetchFunction,
    next_link: NextLinkParser,
    *,
    lanes: int,
    pacing: Pacing = Pacing(),
    on_loop: LoopPolicy = "fail",
    jobs: JobGrouping | None = None,
) -> DataFrame:
    """Return one row per call made for `requests`, which must have a `request` URL and a `lane`.

    A page is retried (`retryable`) after a transport error, an HTTP 429 or a malformed body. Errors are
    returned as rows, with query strings removed because they may contain credentials. A page is marked `looped`
    if the request has already followed its link. Once a request in one of the `jobs` fails, the job's remaining
    requests are skipped: each gets a row with `SKIPPED_CHUNK_ERROR` and no timestamp.

    The output keeps all request columns except the optional `context`. Rows that differ only in `context` form
    a single request, and the fetch function receives their contexts as a sorted iterator.
    """
    key_cols = [name for name in requests.columns if name != "context"]
    schema = StructType(
        [*requests.select(*key_cols).schema, *StructType.fromDDL(CALL_DDL)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        paginate = partial(
            _paginate_with_retries,
            fetch=fetch,
            next_link=next_link,
            pacing=pacing,
            on_loop=on_loop,
        )
        for row in _fetch_until_job_failure(
            _iter_requests(batches, key_cols), paginate, jobs
        ):
            rows.append(row)
            buffered_chars += len(row["body"] or "") + 1000
            if buffered_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    by_lane = requests.repartitionById(lanes, pmod("lane", lit(lanes)).cast("int"))
    order = dict.fromkeys(
        [
            "lane",
            *([*jobs.key, jobs.order] if jobs else []),
            "request",
            *key_cols,
            *requests.columns,
        ]
    )
    return by_lane.sortWithinPartitions(*order).mapInArrow(fetch_partition, schema)


def next_bar_page(body: str) -> str | None:
    """Validate a bars response by the rules of `decode_responses` and return its next-page URL if the status is OK."""
    response = _parse_json_object(body)
    _validate_field_types(response, str, "status", "ticker", "next_url")
    _validate_field_types(response, int, "resultsCount")
    _validate_field_types(response, list, "results")
    for bar in response.get("results") or ():
        _validate_field_types(bar, int, "t")
        _validate_field_types(bar, int | float, "o", "h", "l", "c", "vw")
        if not all(_is_valid_count(bar.get(name)) for name in ("v", "n")):
            raise ValueError("unreadable volume or trade count")
    return response.get("next_url") if response.get("status") == "OK" else None


def refuses_bars(body: str) -> bool:
    """Return whether a well-formed bars response reports an error."""
    return json.loads(body).get("status") not in ("OK", "DELAYED")


def next_listing_page(body: str) -> str | None:
    """Return the next-page URL from a vendor catalog page, a fund holdings page or a bare pagination envelope."""
    page = _parse_json_object(body)
    _validate_field_types(page, str, "next_url")
    return page.get("next_url")


def no_next_page(body: str) -> None:
    """Return None, for downloads that are not paginated."""


def _iter_requests(
    batches: Iterable[pa.RecordBatch], key_cols: list[str]
) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for values, group in groupby(rows, key=itemgetter(*key_cols)):
        yield dict(zip(key_cols, values), context=(row.get("context") for row in group))


def _fetch_until_job_failure(
    requests: Iterable[dict],
    paginate: Callable[[dict], Iterable],
    jobs: JobGrouping | None,
) -> Iterator[dict]:
    failed_job = None
    for request in requests:
        job = jobs and [request[name] for name in jobs.key]
        if job and job == failed_job:
            yield request | FetchResponse(None, error=SKIPPED_CHUNK_ERROR)._asdict() | {
                "page_no": 0
            }
            continue
        for last_call in paginate(request):
            yield last_call
        if job and (
            last_call["retryable"]
            or last_call["http_status"] != 200
            or jobs.is_refusal(last_call["body"])
        ):
            failed_job = job


def _paginate_with_retries(
    request: dict,
    fetch: FetchFunction,
    next_link: NextLinkParser,
    pacing: Pacing,
    on_loop: LoopPolicy,
) -> Iterator[dict]:
    cursor, visited_urls = None, set()
    for page_no in count():
        for attempt in range(1, pacing.attempts + 1):
            response = _try_fetch(
                fetch,
                FetchRequest(cursor or request["request"], request, page_no, attempt),
            )
            next_url, retryable = _judge(response, next_link)
            if (looped := next_url in visited_urls) and on_loop == "fail":
                response = FetchResponse(None, error="next-page links form a loop")
                retryable = True
            redacted_url = cursor and re.sub(CREDENTIAL_PARAMETER, "", cursor)
            page_info = {
                "page_no": page_no,
                "attempt": attempt,
                "cursor_url": redacted_url,
                "looped": looped,
            }
            yield request | page_info | response._asdict() | {
                "retryable": retryable,
                "received_at": datetime.now(UTC),
            }
            should_retry = retryable and attempt < pacing.attempts
            if delay := max(pacing.call_gap, pacing.retry_gap if should_retry else 0):
                pacing.sleep(delay)
            if not should_retry:
                break
        if not next_url or looped and on_loop != "follow":
            return
        cursor = next_url
        visited_urls.add(next_url)


def _try_fetch(fetch: FetchFunction, call: FetchRequest) -> FetchResponse:
    try:
        response = fetch(call)
    except Exception as exc:
        response = FetchResponse(None, error=f"{type(exc).__name__}: {exc}")
    return response._replace(
        error=response.error and re.sub(QUERY_STRING, "", response.error)
    )


def _judge(
    response: FetchResponse, next_link: NextLinkParser
) -> tuple[str | None, bool]:
    """Return the response's next-page URL and whether the call is retryable."""
    if response.http_status != 200:
        return None, response.http_status in (None, 429)
    try:
        return next_link(response.body or ""), False
    except (ValueError, RecursionError):
        return None, True


def _parse_json_object(body: str) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    document = json.loads(body, parse_constant=reject_constant)
    _validate_field_types(document, object)
    return document


def _validate_field_types(document: object, expected_type: type, *fields: str) -> None:
    if not isinstance(document, dict):
        raise ValueError("not a JSON object")
    for name in fields:
        value = document.get(name)
        type_matches = isinstance(value, expected_type) and not isinstance(value, bool)
        if value is not None and not (
            type_matches and (expected_type is not int or -(2**63) <= value < 2**63)
        ):
            raise ValueError(f"member {name} has the wrong type")


def _is_valid_count(value: object) -> bool:
    return (
        value is None
        or bool(re.fullmatch(JSON_NUMBER, str(value)))
        and abs(float(str(value))) < 2**63
    )
