"""Commits of the warehouse: all tables change together, and a stopped load changes nothing."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of, sql_rows
from keyday.jobs import loads, warehouse_reports
from keyday.operators import search
from keyday.plans import load as L
from keyday.plans.token_index import index_posts, search_index
from keyday.plans.warehouse import Warehouse
from keyday.session import shared_root
from keyday.sources import archive
from keyday.streaming import incremental

FOLDER = data_dir("sf0.001")
DAY = dt.date(2026, 3, 14)
TABLES = ("fact_tweets", "mapping_table", "dim_users", "dim_places")
POST = "tweet_id long, day date, impression_cnt int, fetched_at timestamp"


def new_root(spark):
    return f"{shared_root(spark)}/commits-{uuid.uuid4().hex[:12]}"


def facts(spark, *rows):
    """Facts with made-up ids, views and fetch times; the other columns are null."""
    df = spark.createDataFrame([(i, DAY, views, at and dt.datetime(2026, 3, at)) for i, views, at in rows], POST)
    schema = Warehouse(spark, "unused")._empty(loads.ALL_TABLES["fact_tweets"]).schema
    return df.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns))


def views(wh):
    return {r.tweet_id: r.impression_cnt for r in wh.read("fact_tweets").collect()}


def test_a_load_that_stops_at_any_write_changes_nothing(spark, monkeypatch):
    work = new_root(spark)
    request = lambda day: spark.createDataFrame([("Quorvel", day, 0, 50)], "keyword string, day date, position int, max_page int")
    lake, wh, _, _ = loads.run_batches(spark, FOLDER, request(DAY), work)
    before = {t: rows_of(wh.read(t)) for t in TABLES}
    other = request(DAY - dt.timedelta(days=1))
    L.land(lake, L.collect(*loads._tables(spark, FOLDER), other, f"{work}/other"), other)
    done = []

    def stopping(self, name, df, kind="new", write=Warehouse._write):
        part = write(self, name, df, kind)
        done.append(name)
        if len(done) > step:
            raise InterruptedError(name)  # the files are written, the commit never comes
        return part

    for step in range(4):
        done.clear()
        with monkeypatch.context() as patched:
            patched.setattr(Warehouse, "_write", stopping)
            with pytest.raises(InterruptedError):
                L.load(wh, L.stage(lake, other), other)
        assert {t: rows_of(Warehouse(spark, wh.root).read(t)) for t in TABLES} == before
    L.load(wh, L.stage(lake, other), other)
    assert wh.count("fact_tweets") == wh.count("mapping_table") > len(before["fact_tweets"])


def test_earlier_versions_stay_readable(spark):
    wh = Warehouse(spark, new_root(spark))
    wh.insert_new("fact_tweets", facts(spark, (1, 10, None)))
    with wh.transaction():
        wh.insert_new("fact_tweets", facts(spark, (1, 99, None), (2, 20, None)))
        assert views(wh) == {1: 10, 2: 20} and Warehouse(spark, wh.root).count("fact_tweets") == 1
    wh.rewrite("fact_tweets", lambda rows: rows.where("tweet_id != 1"))
    assert [wh.read("fact_tweets", version=v).count() for v in (1, 2, 3)] == [1, 2, 1]
    assert wh.sizes("fact_tweets") == {1: 1, 2: 2, 3: 1}
    wh.create_tables()
    assert wh.count("fact_tweets") == 0 and wh.read("fact_tweets", version=2).count() == 2


def test_two_writers_are_noticed(spark):
    root = new_root(spark)
    wh = Warehouse(spark, root)
    with pytest.raises(RuntimeError, match="two writers"):
        with wh.transaction():
            wh.append("fact_tweets", facts(spark, (1, 1, None)))
            log, wh.log = wh.log, lambda: []  # as if the other commit came in between
            Warehouse(spark, root).append("fact_tweets", facts(spark, (2, 2, None)))
        wh.log = log
        wh.read("fact_tweets")


def test_earlier_fetches_count_and_stored_files_stay(spark):
    """In any order; facts of another load keep their values."""
    wh = Warehouse(spark, new_root(spark))
    wh.insert_new("fact_tweets", facts(spark, (1, 5000, None)))
    wh.insert_earliest(facts(spark, (1, 1, 15), (2, 300, 17), (3, 30, 15)))
    first = wh._parts()["fact_tweets"]
    wh.insert_earliest(facts(spark, (2, 200, 16), (3, 31, 16)))
    wh.insert_earliest(facts(spark, (2, 100, 15), (1, 0, 14)))
    wh.insert_earliest(facts(spark, (2, 100, 15)))
    assert first.items() <= wh._parts()["fact_tweets"].items()
    assert views(wh) == {1: 5000, 2: 100, 3: 30}
    wh.insert_new("fact_tweets", facts(spark, (2, 9, None)))
    wh.compact("fact_tweets")
    assert views(wh) == {1: 5000, 2: 100, 3: 30} and len(wh._parts()["fact_tweets"]) == 1
    wh.insert_earliest(facts(spark, (2, 90, 14), (3, 29, 14)))
    wh.rewrite("fact_tweets", lambda rows: rows.where("tweet_id != 2"))
    assert views(wh) == {1: 5000, 3: 29}


def test_streamed_posts_leave_loaded_facts_alone(spark):
    work = new_root(spark)
    requests = archive.requests(spark, FOLDER).where(F.col("day") == F.lit(DAY))
    _, wh, _, _ = loads.run_batches(spark, FOLDER, requests, work, cap=False)
    before = rows_of(wh.read("fact_tweets"))
    rows = archive.tweets(spark, FOLDER)
    rows.write.parquet(f"{work}/archive")
    incremental.daily_incremental(spark, f"{work}/archive", rows.schema, requests, wh.root, f"{work}/checkpoint")
    assert before and rows_of(wh.read("fact_tweets")) == before


def test_nightly_loads_continue_where_they_stopped(spark, monkeypatch):
    work, committed = new_root(spark), []
    insert = Warehouse.insert_new

    def stopping(self, name, rows, return_inserted=False):
        committed.append(name)
        if len(committed) == 8:  # the index of the fourth night
            raise InterruptedError
        return insert(self, name, rows, return_inserted)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "insert_new", stopping)
        with pytest.raises(InterruptedError):
            loads.nightly_loads(spark, FOLDER, work)
    assert len(Warehouse(spark, f"{work}/warehouse").log()) >= 3
    assert rows_of(loads.nightly_loads(spark, FOLDER, work)) == sql_rows(FOLDER, loads.NIGHTLY_LOADS_SQL)


def test_token_index_answers_without_texts(spark):
    wh = Warehouse(spark, new_root(spark))
    posts = archive.tweets(spark, FOLDER)
    index_posts(wh, posts.where("created_at < '2026-03-14'"))
    index_posts(wh, posts)  # again, with the days that were missing
    words = spark.createDataFrame([("Quorvel",), ("the and",), ("!?",), ("nowhere",), ("ember-ai",)], "keyword string")
    found = search_index(wh, words)
    want = search.keyword_tag(posts, words).select("keyword", F.col("id").cast("long").alias("tweet_id")).distinct()
    assert rows_of(found) == rows_of(want) and found.count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(token" in plan and "text" not in plan
