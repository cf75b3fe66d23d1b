"""The ingest stream on JSON-lines files built here: stream equals batch, restarts, guards."""

from __future__ import annotations

import json
import os
import shutil

import pytest

# Event lines made up for the test, with a duplicate, a mistyped field and two noise lines.
FIRST = [
    json.dumps({"ts": 1704067200123, "userId": "1", "sessionId": 10, "page": "NextSong", "song": "Home"}),
    json.dumps({"ts": 1704067200123, "userId": "1", "sessionId": 10, "page": "NextSong", "song": "Home"}),
    "starting generator: seed 1",
]
SECOND = [
    json.dumps({"ts": 1704078001000, "sessionId": "abc", "page": "NextSong", "song": "Sun"}),
    "{broken",
    " {\"ts\": \"1\"}",
]


def _drop(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_s3a_options_take_keys_as_arguments():
    from listenlake.sources.storage import s3a_options

    # Keys made up for the test.
    opts = s3a_options("http://storage:9000", "test-key", "test-secret", ssl=False)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "http://storage:9000"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["spark.hadoop.fs.s3a.access.key"] == "test-key"
