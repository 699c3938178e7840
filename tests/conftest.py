"""Shared fixtures: one local Spark session, data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from chatpulse.session import build_session

TABLES = ("chat_lines", "topic_log", "directory_snapshots", "lexicon_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("chatpulse-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chatpulse-ckpt-", dir="/tmp"))
    yield session


def duck_connection(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    import datetime

    import numpy as np
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def spark_rows(df):
    """Collect a Spark DataFrame with timestamps as UTC epoch microseconds."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(_norm_value(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm_value(v) for v in r))
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
