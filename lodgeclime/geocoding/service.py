"""Per-task geocoding service client with rate limiting, retries and API key redaction."""

import contextlib
import json
import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from typing import NamedTuple

import pandas as pd

from lodgeclime.functions.replies import HTTP_OK

QUOTA_EXCEEDED_STATUS = 402
AUTH_ERROR_STATUSES = (401, 403)
# Statuses indicating that all subsequent calls will also fail.
FATAL_STATUSES = (QUOTA_EXCEEDED_STATUS, *AUTH_ERROR_STATUSES)
# Transient failures; None represents a timeout or connection error.
RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)

_JSON_STRING = re.compile(r'"(?:[^"\\]|\\.)*"?(\s*:)?')


class Reply(NamedTuple):
    status: int | None
    body: str | None = None
    retry_after_seconds: float = 0.0


# Takes a URL and returns a `Reply`, or its leading fields as a plain tuple.
Transport = Callable[[str], tuple]


def http_get(url: str, timeout_seconds: float = 30) -> Reply:
    """Fetch a URL, returning failures as statuses since exceptions could leak the key to logs."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return Reply(response.status, response.read().decode(errors="replace"))
    except urllib.error.HTTPError as error:
        return Reply(
            error.code, None, _parse_retry_after(error.headers.get("Retry-After", ""))
        )
    except (OSError, HTTPException):
        return Reply(None)


def make_env_key_reader(name: str) -> Callable[[], str]:
    """Return a function that reads the API key from an executor environment variable.

    The variable can be populated from a mounted secret, for example.
    """
    return lambda: os.environ[name]


@dataclass(frozen=True)
class GeocodingService:
    """Client for a service that accepts `q=<address>&key=<key>` and any extra `parameters`.

    `read_key` runs on the executors, which keeps the API key out of query plans, serialized tasks
    and logs; see `make_env_key_reader`. Retries use exponential backoff, or the service's
    `Retry-After` if that is longer.
    """

    endpoint: str
    read_key: Callable[[], str]
    parameters: Mapping[str, str] = field(default_factory=dict)
    attempts: int = 5
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 600.0
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if urllib.parse.urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError(
                f"the endpoint must be an http or https URL, not {self.endpoint!r}"
            )

    def call_all(
        self, batches: Iterator[pd.DataFrame], seconds_apart: float
    ) -> Iterator[pd.DataFrame]:
        """Geocode each batch and yield its log rows, one per call.

        Stops after logging a fatal status instead of raising, so earlier replies are still saved.
        """
        api_key = self.read_key().strip()
        limiter = _rate_limiter(seconds_apart)
        if not api_key:
            raise ValueError("the geocoder's key is empty")
        for batch in batches:
            log_rows = []
            for address in batch["query_text"]:
                log_rows += self._call_until_settled(address, api_key, limiter)
                if log_rows[-1]["status"] in FATAL_STATUSES:
                    yield pd.DataFrame(log_rows)
                    return
            yield pd.DataFrame(log_rows)

    def _call_until_settled(
        self, address: str, api_key: str, limiter: Iterator[None]
    ) -> Iterator[dict]:
        url_parts = urllib.parse.urlsplit(self.endpoint)
        query = urllib.parse.urlencode(
            {**self.parameters, "q": address, "key": api_key}
        )
        url = url_parts._replace(
            query=f"{url_parts.query}&{query}".lstrip("&")
        ).geturl()
        backoff_seconds = 0.0
        for attempt in range(self.attempts):
            time.sleep(min(backoff_seconds, self.longest_pause_seconds))
            next(limiter)
            now_ns = time.time_ns()
            status, body, retry_after = Reply(*self.transport(url))
            yield {
                "reply_id": now_ns,
                "query_text": address,
                "fetched_at": pd.Timestamp(now_ns // 1000, unit="us", tz="UTC"),
                "status": status,
                "body": (
                    _sanitize_response_body(body, api_key)
                    if status == HTTP_OK and body
                    else None
                ),
            }
            if status not in RETRYABLE_STATUSES:
                return
            backoff_seconds = max(self.first_pause_seconds * 2**attempt, retry_after)


def _rate_limiter(seconds_apart: float) -> Iterator[None]:
    """Yield at most once every `seconds_apart` seconds."""
    while True:
        next_allowed_time = time.monotonic() + seconds_apart
        yield
        time.sleep(max(0.0, next_allowed_time - time.monotonic()))


def _parse_retry_after(retry_after: str) -> float:
    """Parse a `Retry-After` header (seconds or an HTTP date) into a delay in seconds."""
    with contextlib.suppress(ValueError):
        return int(retry_after)
    with contextlib.suppress(ValueError):
        return parsedate_to_datetime(retry_after).timestamp() - time.time()
    return 0.0


def _sanitize_response_body(body: str, api_key: str) -> str:
    """Unwrap the result list and redact the API key.

    Services often wrap the list in an object that echoes the request, including the key.
    """

    def redact_key(text: str) -> str:
        return re.sub(
            f"{re.escape(api_key)}|{re.escape(urllib.parse.quote_plus(api_key))}",
            "<key>",
            text,
        )

    try:
        payload = json.loads(body)
    except ValueError:
        return redact_key(body)
    body = json.dumps(
        payload.get("results", payload) if isinstance(payload, dict) else payload
    )
    # Redact only string values, so even a very short key can't corrupt field names or numbers.
    return _JSON_STRING.sub(
        lambda match: match[0] if match[1] else redact_key(match[0]), body
    )
