"""Decoding, classification and routing of broker records, checked by brute force."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from fleetlens import jobs
from fleetlens.schema import EVENT_COLUMNS
from fleetlens.sources.lake import read_lake, read_records
from fleetlens.sources.records import decode_events, encode_and_route

TEXT = {"event_type", "event_id", "build_event_id", "platform", "hardware", "branch", "commit_sha", "suite"}
NUMBER = {"duration_seconds", "queue_seconds"}
FLAG = {"success", "passed", "flaky", "signing_ok", "crash_on_test"}


def _payload(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _instant(text):
    if not isinstance(text, str):
        return None
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_decode(value) -> dict:
    """The decoding rules applied to one payload in plain Python."""
    obj = _payload(value)
    out = dict.fromkeys(EVENT_COLUMNS)
    if obj is None:
        return out
    for c in EVENT_COLUMNS:
        v = obj.get(c)
        if v is None:
            continue
        if c in TEXT:
            out[c] = v if isinstance(v, str) else ("non-text", v)
        elif c in NUMBER:
            out[c] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif c in FLAG:
            out[c] = v if isinstance(v, bool) else None
        else:
            out[c] = _instant(v)
    return out


def brute_status(value) -> str:
    decoded = brute_decode(value)
    if all(v is None for v in decoded.values()):
        return "undecodable"
    if decoded["event_type"] not in ("build", "test_run"):
        return "unknown_type"
    if decoded["timestamp"] is None:
        return "no_time"
    obj = _payload(value)
    if any(obj.get(c) is not None and decoded[c] is None for c in EVENT_COLUMNS):
        return "bad_field"
    return "ok"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records_dir(request, sf_dir):
    path = os.path.join(os.path.dirname(sf_dir), request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} is missing")
    return path


@pytest.fixture(scope="module")
def raw(records_dir):
    return pq.read_table(os.path.join(records_dir, "fleet_records.parquet")).to_pylist()


def test_decode_matches_brute_force(spark, records_dir, raw):
    records = read_records(spark, os.path.join(records_dir, "fleet_records.parquet"))
    got = {}
    for r in decode_events(records, keep=["topic", "partition", "offset", "value"]).collect():
        got.setdefault((r.topic, r.partition, r.offset, bytes(r.value) if r.value is not None else None), []).append(r)
    assert sum(len(v) for v in got.values()) == len(raw)
    for rec in raw:
        rows = got[(rec["topic"], rec["partition"], rec["offset"], rec["value"])]
        want = brute_decode(rec["value"])
        for row in rows:
            for c in EVENT_COLUMNS:
                if isinstance(want[c], tuple):
                    assert row[c] is not None, (c, rec)
                else:
                    assert row[c] == want[c], (c, rec, row[c], want[c])


def test_encode_then_decode_gives_rows_back(spark, records_dir):
    lake = read_lake(spark, os.path.join(records_dir, "fleet_lake.parquet"))
    encoded = encode_and_route(lake)
    back = decode_events(encoded).select(*EVENT_COLUMNS)
    assert back.exceptAll(lake).count() == 0
    assert lake.exceptAll(back).count() == 0
    empty = [r.value for r in encoded.collect() if r.value == b"{}"]
    assert len(empty) == lake.where(" AND ".join(f"`{c}` IS NULL" for c in EVENT_COLUMNS)).count()


def test_topic_and_key_follow_the_platform(spark, records_dir):
    lake = read_lake(spark, os.path.join(records_dir, "fleet_lake.parquet"))
    for r in encode_and_route(lake).collect():
        payload = json.loads(r.value)
        platform = payload.get("platform")
        if platform is None:
            assert r.topic is None and r.key is None
        else:
            assert r.topic == "fleet.events." + platform.lower()
            assert bytes(r.key).decode() == platform


def test_decode_job_keeps_every_record(spark, records_dir, raw):
    assert jobs.decode_events(spark, records_dir).count() == len(raw)
