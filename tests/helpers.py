"""Shared test helpers: data folders, a session, DuckDB views, row comparison."""

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
from keyday.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW = ("tweet_archive", "user_archive", "place_archive", "collector_pages",
       "keyword_requests", "lexicon")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def make_session():
    session = build_session("local[4]", "keyday-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyday-ckpt-"))
    return session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str):
    return sorted((tuple(_norm(x) for x in r) for r in duck(folder).sql(sql).fetchall()), key=repr)
