"""Tests for geocoding service calls, using a stubbed HTTP transport."""

import json
import subprocess
import sys
import urllib.error

import pandas as pd
import pytest
from pyspark import cloudpickle

from lodgeclime import schemas
from lodgeclime.geocoding.lookup import geocode_with_status
from lodgeclime.geocoding.service import (
    Reply,
    GeocodingService,
    http_get,
    make_env_key_reader,
)
from lodgeclime.geocoding.web import UnansweredError, WebGeocoder
from lodgeclime.plans.acceptance import run_with_checks
from tests.support import (
    list_data_files,
    hotel,
    make_reading,
    results,
    stop,
    to_sorted_tuples,
)

ENDPOINT = "https://geocoder.invalid/json"
# Dummy value for these tests, not a real credential.
FAKE_API_KEY = "not-a-real-key"


def service(transport, key=FAKE_API_KEY, **options):
    return GeocodingService(
        ENDPOINT, lambda: key, first_pause_seconds=0.001, transport=transport, **options
    )


def call_geocoder(transport, query_texts, seconds_apart=0, **options):
    batches = [pd.DataFrame({"query_text": query_texts})]
    return pd.concat(service(transport, **options).call_all(batches, seconds_apart))


def make_stub_transport(*statuses):
    status_iter = iter(statuses)
    return lambda url: (next(status_iter), "[]")


def test_transient_errors_are_retried_up_to_max_attempts():
    calls = call_geocoder(
        make_stub_transport(429, None, 200, 503, 503, 503, 400),
        ["a", "b", "c"],
        attempts=3,
    )
    assert "".join(calls["query_text"]) == "aaabbbc"


def test_requests_stop_when_quota_is_exhausted():
    assert list(
        call_geocoder(make_stub_transport(200, 402), ["a", "b", "c"])["status"]
    ) == [200, 402]


def test_rate_limit_applies_to_requests_and_retries():
    calls = call_geocoder(
        make_stub_transport(200, 429, 200, 200), ["a", "b", "c"], seconds_apart=0.05
    )
    assert (calls["reply_id"].max() - calls["reply_id"].min()) / 1e9 > 0.14


def test_api_key_does_not_leak_into_replies_or_errors():
    def echo_url(url):
        return 200, json.dumps({"request": url, "results": [{"seen": url}]})

    (body,) = call_geocoder(echo_url, ["a & b"])["body"]
    assert json.loads(body) == [{"seen": f"{ENDPOINT}?q=a+%26+b&key=<key>"}]
    assert FAKE_API_KEY not in str(UnansweredError(1, 401))


@pytest.mark.parametrize("key", ["", " "])
def test_empty_api_key_is_rejected_before_any_request(key):
    with pytest.raises(ValueError, match="key is empty"):
        call_geocoder(stop, ["a"], key=key)


@pytest.mark.parametrize("key", ["1", "lat"])
def test_redacting_short_api_key_does_not_corrupt_coordinates(key):
    assert list(
        call_geocoder(lambda url: (200, results((1.5, 1))), ["a"], key=key)["body"]
    ) == [results((1.5, 1))]


def test_query_params_are_appended_to_existing_endpoint_params():
    requested_urls = []

    def record_request(url):
        requested_urls.append(url)
        return Reply(200)

    client = GeocodingService(
        f"{ENDPOINT}?v=2",
        lambda: FAKE_API_KEY,
        {"limit": "1"},
        transport=record_request,
    )
    list(client.call_all([pd.DataFrame({"query_text": ["a"]})], 0))
    assert requested_urls == [f"{ENDPOINT}?v=2&limit=1&q=a&key={FAKE_API_KEY}"]


def test_retry_respects_retry_after_delay():
    replies = iter([Reply(429, None, 0.1), Reply(200, "[]")])
    first_call_ns, retry_ns = call_geocoder(lambda url: next(replies), ["a"])[
        "reply_id"
    ]
    assert (retry_ns - first_call_ns) / 1e9 >= 0.1


def test_pickled_task_excludes_api_key_and_loads_without_package(monkeypatch, tmp_path):
    monkeypatch.setenv("GEOCODER_KEY", FAKE_API_KEY)
    pickled_task = cloudpickle.dumps(
        GeocodingService(ENDPOINT, make_env_key_reader("GEOCODER_KEY")).call_all
    )
    assert FAKE_API_KEY.encode() not in pickled_task
    unpickle_script = "import pickle, sys; sys.modules['lodgeclime'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (urllib.error.HTTPError(ENDPOINT, 503, "busy", {}, None), (503, None, 0)),
        (
            urllib.error.HTTPError(ENDPOINT, 429, "wait", {"Retry-After": "7"}, None),
            (429, None, 7),
        ),
        (TimeoutError(), (None, None, 0)),
    ],
)
def test_http_failures_map_to_reply_statuses(monkeypatch, failure, reply):
    def raise_failure(*_, **__):
        raise failure

    monkeypatch.setattr("urllib.request.urlopen", raise_failure)
    assert http_get(ENDPOINT) == reply


def test_rerun_requests_only_unanswered_addresses(spark, frame, tmp_path):
    body = results((1.5, 2.5))
    rows = [
        hotel(1),
        hotel(2),
        hotel(3, address="Quay"),
        hotel(4, 1.0, 1.0, address="Known"),
    ]

    def run_geocoding(transport):
        client = service(transport, attempts=2)
        options = {"addresses_per_commit": 1, "allow_unanswered": True}
        geocoder = WebGeocoder(client, str(tmp_path), 1000, **options)
        geocoded_rows = to_sorted_tuples(
            geocode_with_status(frame(rows, schemas.HOTELS), geocoder)
        )
        logged_statuses = to_sorted_tuples(geocoder.read_log(spark).select("status"))
        return [row[5] for row in geocoded_rows], geocoded_rows[2][-1], logged_statuses

    first_run = run_geocoding(
        lambda url: (None, None) if "Quay" in url else (200, body)
    )
    assert first_run == (
        [1.5, 1.5, None, 1.0],
        "unanswered",
        [(200,), (None,), (None,)],
    )
    second_run = run_geocoding(lambda url: (200, body))
    assert second_run == (
        [1.5, 1.5, 1.5, 1.0],
        "filled",
        [(200,), (200,), (None,), (None,)],
    )


@pytest.mark.parametrize(
    ("refusal", "reason"),
    [(402, "quota"), (403, "key was refused"), (503, "kept failing")],
)
def test_http_errors_fail_job_without_data_loss(
    spark, frame, tmp_path, refusal, reason
):
    body = results((1.5, 2.5))
    output_path = f"{tmp_path}/output"
    hotels_df = frame(
        [hotel(n, address=f"{n} Quay") for n in range(20)], schemas.HOTELS
    )
    weather_df = frame([make_reading(1.5, 2.5, 1.0)], schemas.WEATHER)
    weather_df.write.parquet(output_path)
    original_files = list_data_files(output_path)

    def make_geocoder(successful_calls):
        statuses = iter([200] * successful_calls)
        client = service(lambda url: (next(statuses, refusal), body), attempts=2)
        return WebGeocoder(client, f"{tmp_path}/log", 1000, tasks=1)

    with pytest.raises(UnansweredError, match=f"17 addresses unanswered: .*{reason}"):
        run_with_checks(hotels_df, weather_df, make_geocoder(3), output_path)
    assert list_data_files(output_path) == original_files
    assert make_geocoder(0).read_log(spark).where("status = 200").count() == 3
    assert (
        run_with_checks(hotels_df, weather_df, make_geocoder(17), output_path)
        .first()
        .all_located
    )
