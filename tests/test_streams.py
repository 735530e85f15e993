"""The daily increment as a restartable stream, on a small archive built here."""

import tempfile

from pyspark.sql import functions as F

from keyday.streaming import incremental
from test_loads import (
    BASE, DAY, PLACE_DDL, REQ_DDL, T1, T2, USER_DDL, archive_rows, users_rows,
)
from test_search import ARCHIVE_DDL


def test_increment_stores_dimensions_and_restarts_cleanly(spark):
    work = tempfile.mkdtemp(prefix="keyday-stream-")
    rows = archive_rows(second_fetch=True)
    source = f"{work}/archive"
    spark.createDataFrame(rows, ARCHIVE_DDL).write.parquet(source)
    users = spark.createDataFrame(users_rows(second_fetch=True), USER_DDL)
    places = spark.createDataFrame([("p1", "Norway", "Oslo", "city", None, None)], PLACE_DDL)
    requests = spark.createDataFrame([("spark", DAY, 0, 50)], REQ_DDL)
    schema = spark.createDataFrame([], ARCHIVE_DDL).schema

    def run():
        return incremental.daily_incremental(
            spark, source, schema, requests, f"{work}/wh", f"{work}/ckpt",
            users=users, places=places)

    wh = run()
    facts = wh.read("fact_tweets")
    assert sorted(r.tweet_id - BASE for r in facts.collect()) == [1, 2, 3]
    # The first fetch of a post is kept: post 2's later fetch does not replace it.
    assert facts.where(F.col("tweet_id") == BASE + 2).first().impression_cnt == 1999
    users_stored = {r.user_id: r.username for r in wh.read("dim_users").collect()}
    assert users_stored == {11: "second", 12: "twelve"}
    assert [r.place_id for r in wh.read("dim_places").collect()] == ["p1"]
    before = [wh.count(t) for t in ("fact_tweets", "mapping_table", "dim_users", "dim_places")]

    run()
    after = [wh.count(t) for t in ("fact_tweets", "mapping_table", "dim_users", "dim_places")]
    assert before == after == [3, 3, 2, 1]


def test_restart_after_new_files_equals_one_run_over_all(spark):
    work = tempfile.mkdtemp(prefix="keyday-stream-")
    rows = archive_rows(second_fetch=True)
    # Made-up late arrival: a post created on the batch day but fetched a week later.
    late = list(rows[0])
    late[0] = str(BASE + 9)
    late[11] = late[11].replace(day=22)
    rows.append(tuple(late))
    requests = spark.createDataFrame([("spark", DAY, 0, 50)], REQ_DDL)
    schema = spark.createDataFrame([], ARCHIVE_DDL).schema

    def stored(wh):
        facts = sorted((r.tweet_id, r.impression_cnt) for r in wh.read("fact_tweets").collect())
        index = sorted((r.tweet_id, r.keyword_date) for r in wh.read("mapping_table").collect())
        return facts, index

    # In parts: two files first, then a third arrives and the query restarts.
    source = f"{work}/in-parts"
    for i, part in enumerate([rows[:2], rows[2:4], rows[4:]]):
        spark.createDataFrame(part, ARCHIVE_DDL).coalesce(1).write.parquet(f"{source}/part{i}")
    parts = f"{source}/part*/*.parquet"
    first = incremental.daily_incremental(spark, f"{source}/part[01]/*.parquet", schema,
                                          requests, f"{work}/wh", f"{work}/ckpt")
    assert len(stored(first)[0]) == 3
    again = incremental.daily_incremental(spark, parts, schema, requests,
                                          f"{work}/wh", f"{work}/ckpt")

    whole = f"{work}/whole"
    spark.createDataFrame(rows, ARCHIVE_DDL).coalesce(1).write.parquet(whole)
    once = incremental.daily_incremental(spark, whole, schema, requests,
                                         f"{work}/wh-once", f"{work}/ckpt-once")
    facts, index = stored(again)
    assert [t - BASE for t, _ in facts] == [1, 2, 3, 9]
    assert index == stored(once)[1]
    assert len(index) == 4


def test_files_in_reverse_fetch_order_with_a_restart(spark):
    work = tempfile.mkdtemp(prefix="keyday-stream-")
    rows = archive_rows(second_fetch=True)
    requests = spark.createDataFrame([("spark", DAY, 0, 50)], REQ_DDL)
    schema = spark.createDataFrame([], ARCHIVE_DDL).schema
    # The later fetch of post 2 arrives first; its first fetch comes after a restart.
    for i, part in enumerate([rows[3:], rows[:3]]):
        spark.createDataFrame(part, ARCHIVE_DDL).coalesce(1).write.parquet(f"{work}/archive/part{i}")
        source = f"{work}/archive/part*/*.parquet"
        wh = incremental.daily_incremental(spark, source, schema, requests, f"{work}/wh", f"{work}/ckpt")
        counts = incremental.stream_keyword_day_counts(
            spark, source, schema, requests, f"{work}/counts", f"{work}/ckpt-counts")
    assert {r.tweet_id - BASE: r.impression_cnt for r in wh.read("fact_tweets").collect()} == {1: 0, 2: 1999, 3: 2000}
    assert wh.count("mapping_table") == 3
    assert [tuple(r) for r in counts.collect()] == [("spark_2023-02-14", 3)]


def test_counts_for_many_keywords(spark):
    work = tempfile.mkdtemp(prefix="keyday-stream-")
    spark.createDataFrame(archive_rows(second_fetch=True), ARCHIVE_DDL).write.parquet(f"{work}/archive")
    schema = spark.createDataFrame([], ARCHIVE_DDL).schema
    words = ["spark", "rain spark", *(f"word{i}" for i in range(600))]
    requests = spark.createDataFrame([(w, DAY, i, 50) for i, w in enumerate(words)], REQ_DDL)
    counts = incremental.stream_keyword_day_counts(
        spark, f"{work}/archive", schema, requests, f"{work}/counts", f"{work}/ckpt")
    assert sorted(map(tuple, counts.collect())) == [("rain spark_2023-02-14", 1), ("spark_2023-02-14", 3)]


def test_pages_in_reverse_fetch_order(spark):
    work = tempfile.mkdtemp(prefix="keyday-stream-")
    ddl = ("run_id long, keyword string, day date, page_no int, fetched_at timestamp, "
           "data array<struct<id:string,public_metrics:struct<impression_count:int,like_count:int>>>")
    for i, (fetched, views) in enumerate([(T2, 50), (T1, 10)]):
        page = (i, "spark", DAY, 1, fetched, [("7", (views, 1))])
        spark.createDataFrame([page], ddl).coalesce(1).write.parquet(f"{work}/pages/part{i}")
        posts = incremental.stream_page_flatten(
            spark, f"{work}/pages/part*/*.parquet", spark.createDataFrame([], ddl).schema,
            f"{work}/posts", f"{work}/ckpt")
    assert [tuple(r) for r in posts.collect()] == [("spark", DAY, 7, 10, 1)]
