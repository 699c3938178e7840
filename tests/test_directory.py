"""Directory snapshots: name slots, subscriptions, shards and rejects on small made-up bodies.

The bodies below are invented for the test; they mimic the directory's
response shape, including the odd cases stored snapshots contain.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chatpulse.plans import directory as dq
from chatpulse.sources import tables
from tests.conftest import data_dir, spark_rows


def _streams(names, extra=None):
    body = {"_total": len(names), "streams": [{"viewers": 100 - i, "channel": {"name": n}}
                                             for i, n in enumerate(names)]}
    if extra:
        body.update(extra)
    return json.dumps(body)


FOURTEEN = [f"c{i:02d}" for i in range(14)]
BODIES = {
    1: _streams(FOURTEEN),
    2: json.dumps({"streams": []}),
    3: _streams(["solo"]),
    4: '{"streams": [{"channel": {"name": "a"}}, {"channel": {"name": 7}}, {"channel": {"name": null}}, '
       '{"channel": {"name": "b"}}]}',
    5: '{"streams": [{"channel": {"display_name": "x"}}, {"channel": {"name": "a"}}]}',
    6: _streams(["a", "a", "b"]),
    7: '{"streams": [{"channel": {"team": {"name": "t"}, "name": "b"}}]}',
    8: "{",
    9: None,
    10: '{"featured": [{"channel": {"name": "f"}}], "streams": [{"channel": {"name": "Ab", "x": 1}}, '
        '{"channel": {"name": {"z": 1, "a": [1, 2.50]}}}]} trailing',
    11: '{"featured": [{"channel": {"name": "f"}}], "streams": [{"channel": {"name": "Ab"}}, '
        '{"channel": {"name": {"z": 1, "a": [1, 2.50]}}}, {"channel": {"name": "caf\\u00e9"}}]}',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("directory"))
    base = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    rows = [(sid, base + dt.timedelta(hours=sid), 200 if body else 503, body) for sid, body in BODIES.items()]
    spark.createDataFrame(rows, tables.DIRECTORY_SNAPSHOTS).coalesce(1).write.parquet(
        f"{path}/directory_snapshots.parquet")
    return path


def _by_snapshot(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(tuple(r[1:]))
    return {k: sorted(v) for k, v in out.items()}


def test_recursive_slots(spark, folder):
    got = _by_snapshot(spark_rows(dq.directory_channels_recursive(spark, folder)))
    assert got[1] == [(i, n, True) for i, n in enumerate(FOURTEEN)]
    assert 2 not in got
    assert got[3] == [(0, "solo", True)]
    assert got[4] == [(0, "a", True), (1, "7", False), (2, None, False), (3, "b", True)]
    assert got[5] == [(0, "a", True)]
    assert got[7] == [(0, "t", True), (1, "b", True)]
    assert 8 not in got and 9 not in got and 10 not in got
    assert got[11] == [(0, "f", True), (1, "Ab", True), (2, '{"z":1,"a":[1,2.50]}', False), (3, "café", True)]


def test_known_shape_channels(spark, folder):
    got = _by_snapshot(spark_rows(dq.directory_channels(spark, folder)))
    assert got[4] == [(0, "a", True), (1, "7", False), (2, "b", True)]
    assert got[7] == [(0, "b", True)]
    assert got[11][0] == (0, "Ab", True) and got[11][2] == (2, "café", True)
    assert 8 not in got and 10 not in got


def test_known_shape_keeps_text_and_the_last_of_repeated_keys():
    from chatpulse.functions import json_slots as js
    body = ('{"streams": [{"channel": {"name": "x", "name": 7.50}}, {"channel": {"name": 1e3}}, {"channel": {"name": null}},'
            '{"channel": 1}, 2, {"channel": {"name": {"b": 1, "a": [2.0]}}}], "name": "no"}')
    found = [(name, is_string) for name, is_string, _ in js.listed_names(js.parse_document(body))]
    assert found == [("7.50", False), ("1e3", False), ('{"b":1,"a":[2.0]}', False)]


def test_subscriptions_apply_the_limit_first(spark, folder):
    got = _by_snapshot(spark_rows(dq.subscriptions(spark, folder)))
    assert got[1] == sorted((n, i) for i, n in enumerate(FOURTEEN[:11]))
    assert got[3] == [("solo", 0)]
    assert got[6] == [("a", 0), ("b", 2)]
    assert 2 not in got and 8 not in got


def test_shards(spark, folder):
    got = _by_snapshot(spark_rows(dq.channel_shards(spark, folder)))
    assert sorted(got[1]) == sorted((i // 4, "#" + n) for i, n in enumerate(FOURTEEN[:11]))


def test_rejects(spark, folder):
    got = sorted(spark_rows(dq.directory_rejects(spark, folder)), key=repr)
    assert (8, None, "malformed_body", None) in got
    assert (9, None, "missing_body", None) in got
    assert (10, None, "malformed_body", None) in got
    assert (4, 1, "not_a_string", "7") in got
    assert (4, 2, "not_a_string", "null") in got
    assert (11, 2, "not_a_string", '{"z":1,"a":[1,2.50]}') in got
    assert len(got) == 6


def test_stored_snapshots_agree_between_shapes(spark):
    """On stored bodies, the known-shape names are the stream slots of the recursive walk."""
    path = data_dir("sf0.01")
    known = spark_rows(dq.directory_channels(spark, path).select("snapshot_id", "name", "is_string"))
    rec = spark_rows(dq.directory_channels_recursive(spark, path).where("name IS NOT NULL")
                     .select("snapshot_id", "name", "is_string"))
    assert set(known) <= set(rec)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_known_shape_matches_sql(spark, folder):
    from tests.conftest import assert_same_rows, duck_connection
    path = data_dir(folder)
    assert_same_rows(dq.directory_channels(spark, path), duck_connection(path), dq.DIRECTORY_CHANNELS_SQL)
