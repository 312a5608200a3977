"""Extraction from a database and lookups at a service, both inside the test's own process."""

import os
import uuid

import pytest
from parcelmart.sources.tracking import fetch_by_key, fetch_logged

EMBEDDED = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_a_stopped_run_calls_only_the_missing_keys_afterwards(spark, tmp_path):
    calls, log = tmp_path / "calls", str(tmp_path / "log")
    calls.mkdir()

    class Stopped(BaseException):
        """Ends the worker, as a lost machine would."""

    def service(stops):
        def fetch(key):
            if stops and len(os.listdir(calls)) >= 12:
                raise Stopped
            (calls / f"{key}-{uuid.uuid4().hex}").touch()
            if key == "k7" and stops:
                raise ValueError("made-up failure")
            return f"reply {key}"

        return fetch

    keys = spark.createDataFrame([(f"k{i}",) for i in range(40)] + [("k1",), (None,)], "key string")
    with pytest.raises(Exception):
        fetch_logged(keys, "key", service(True), log, waves=10, partitions=1, attempts=1)
    logged = {r.requested_key for r in spark.read.parquet(log).where("error is null").collect()}
    assert 0 < len(logged) < 40
    before = set(os.listdir(calls))
    replies = fetch_logged(keys, "key", service(False), log, waves=10, partitions=2).collect()
    assert sorted((r.requested_key, r.body) for r in replies) == sorted((f"k{i}", f"reply k{i}") for i in range(40))
    assert {c.split("-")[0] for c in set(os.listdir(calls)) - before} == {f"k{i}" for i in range(40)} - logged


def test_failing_calls_are_tried_again(spark, tmp_path):
    tries = tmp_path / "tries"
    tries.mkdir()

    def fetch(key):
        (tries / uuid.uuid4().hex).touch()
        if len(os.listdir(tries)) < 3:
            raise OSError("made-up failure")
        return "reply"

    keys = spark.createDataFrame([("a",)], "key string")
    assert [r.body for r in fetch_by_key(keys, "key", fetch, 1, attempts=3, pause=0.01).collect()] == ["reply"]
