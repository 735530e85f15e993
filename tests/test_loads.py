"""Lake, staging and insert-only loads on a small archive built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyday.jobs import loads
from keyday.plans import load as L
from keyday.plans.warehouse import Warehouse
from keyday.sources.lake import Lake
from test_search import ARCHIVE_DDL

BASE = 1625000000000000000
DAY = dt.date(2023, 2, 14)
T1 = dt.datetime(2023, 2, 15, 1, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2023, 2, 16, 1, 0, tzinfo=dt.timezone.utc)
USER_DDL = ("id string, name string, location string, description string, verified boolean, "
            "verified_type string, collected_at timestamp")
PLACE_DDL = ("id string, country string, full_name string, place_type string, geo string, "
             "contained_within string")
REQ_DDL = "keyword string, day date, position int, max_page int"


def tweet(n, author, created, text, sensitive, place, versions, impressions, collected):
    tid = str(BASE + n)
    history = [str(BASE + n - 1000000000)] * (versions - 1) + [tid]
    geo = None if place is None else (place,)
    return (tid, author, created, text, sensitive, "en", False, False, geo, history,
            (0, 0, 0, 0, impressions), collected)


def archive_rows(second_fetch):
    rows = [
        tweet(1, "11", "2023-02-14T00:00:00.000Z", "spark is good", False, "p1", 1, 0, T1),
        tweet(2, "11", "2023-02-14T23:59:59.987Z", "Spark and rain 😀", True, None, 2, 1999, T1),
        tweet(3, "12", "2023-02-14T12:00:00.000Z", "spark is not good", None, "p9", 1, 2000, T1),
    ]
    if second_fetch:
        rows.append(tweet(2, "11", "2023-02-14T23:59:59.987Z", "Spark and rain 😀", True, None,
                          2, 5000, T2))
    return rows


def users_rows(second_fetch):
    rows = [("11", "first", None, None, False, "none", T1),
            ("11", "first", None, None, False, "none", T1),
            ("12", "twelve", "x", None, None, None, T1)]
    if second_fetch:
        rows.append(("11", "second", None, None, False, "none", T2))
    return rows


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="keyday-load-")


def run(spark, work, second_fetch, keyword, position, tag, cap=True, archive=None):
    tweets = spark.createDataFrame(archive or archive_rows(second_fetch), ARCHIVE_DDL)
    users = spark.createDataFrame(users_rows(second_fetch), USER_DDL)
    places = spark.createDataFrame([("p1", "Norway", "Oslo", "city", None, None)], PLACE_DDL)
    req = spark.createDataFrame([(keyword, DAY, position, 50)], REQ_DDL)
    lake, wh = Lake(spark, f"{work}/lake"), Warehouse(spark, f"{work}/wh")
    L.land(lake, L.collect(tweets, users, places, req, f"{work}/run-{tag}", cap=cap), req)
    landed = L.check_landed(lake, req).collect()
    failed = L.load(wh, L.stage(lake, req), req).collect()
    return lake, wh, landed, failed


def counts(wh):
    return (wh.count("fact_tweets"), wh.count("mapping_table"), wh.count("dim_users"))


def test_golden_loads(spark, work):
    _, wh, landed, failed = run(spark, work, False, "spark", 0, "a")
    assert landed[0].n_rows == 3 and landed[0].ok and failed == []
    assert counts(wh) == (3, 3, 2)
    run(spark, work, True, "rain", 1, "b")
    assert counts(wh) == (3, 4, 2)
    run(spark, work, True, "spark", 0, "a2")
    assert counts(wh) == (3, 4, 2)

    facts = {r.tweet_id - BASE: r for r in wh.read("fact_tweets").collect()}
    assert facts[2].impression_cnt == 1999
    assert facts[2].dt == dt.datetime(2023, 2, 14, 23, 59, 59)
    assert [n for n, r in sorted(facts.items()) if r.is_edited] == [2]
    assert facts[3].possibly_sensitive is None and facts[3].place_id == "p9"
    users = {r.user_id: r for r in wh.read("dim_users").collect()}
    assert users[11].username == "first" and users[11].verified is False
    assert users[12].verified is True
    assert [r.place_id for r in wh.read("dim_places").collect()] == ["p1"]
    keys = sorted(r.keyword_date for r in wh.read("mapping_table").collect())
    assert keys == ["rain_2023-02-14"] + ["spark_2023-02-14"] * 3


def test_rerun_with_empty_batch_leaves_no_stale_lines(spark, work):
    lake, _, landed, _ = run(spark, work, False, "spark", 0, "a")
    assert landed[0].n_rows == 3
    empty = [tweet(1, "11", "2023-02-14T00:00:00.000Z", "nothing to see", False, None, 1, 0, T1)]
    lake, _, landed, _ = run(spark, work, False, "spark", 0, "b", archive=empty)
    assert landed[0].n_rows == 0 and not landed[0].ok
    assert lake.read("tweets").count() == 0


@pytest.mark.parametrize("cap", [False, True])
def test_bad_rows_fail_only_their_batch(spark, work, cap):
    rows = archive_rows(False) + [
        tweet(5, "13", "2023-02-14T05:00:00.000Z", "rain again", False, None, 1, 3, T1)]
    bad = list(rows[-1])
    bad[0] = "abc"  # made-up malformed id for the test
    rows[-1] = tuple(bad)
    tweets = spark.createDataFrame(rows, ARCHIVE_DDL)
    users = spark.createDataFrame(users_rows(False), USER_DDL)
    places = spark.createDataFrame([("p1", "Norway", "Oslo", "city", None, None)], PLACE_DDL)
    req = spark.createDataFrame([("spark", DAY, 0, 50), ("rain", DAY, 1, 50)], REQ_DDL)
    lake, wh = Lake(spark, f"{work}/lake"), Warehouse(spark, f"{work}/wh")
    L.land(lake, L.collect(tweets, users, places, req, f"{work}/run", cap=cap), req)
    failed = [(r.keyword, r.day) for r in L.load(wh, L.stage(lake, req), req).collect()]
    assert failed == [("rain", DAY)]
    assert counts(wh) == (3, 3, 2)


def test_load_of_everything_fails_on_a_bad_row(spark, work):
    bad = ("12x", *archive_rows(False)[0][1:])  # made-up malformed id for the test
    for name, rows, ddl in (("tweet_archive", [*archive_rows(False), bad], ARCHIVE_DDL),
                            ("user_archive", users_rows(False), USER_DDL),
                            ("place_archive", [("p1", "Norway", "Oslo", "city", None, None)], PLACE_DDL),
                            ("keyword_requests", [("spark", DAY, 0, 50)], REQ_DDL)):
        spark.createDataFrame(rows, ddl).write.parquet(f"{work}/{name}.parquet")
    with pytest.raises(ValueError, match="spark on 2023-02-14"):
        loads.warehouse_load(spark, work)


@pytest.mark.parametrize("entity", ["tweets", "users", "places"])
def test_malformed_json_line(spark, work, entity):
    lake, _, _, _ = run(spark, work, False, "spark", 0, "a")
    leaf = f"{work}/lake/{entity}/keyword=spark/day=2023-02-14"
    with open(os.path.join(leaf, "part-zz-broken.json"), "w") as fh:
        fh.write('{"id": "1625000000000000009", "text": \n')  # made-up broken line
    req = spark.createDataFrame([("spark", DAY, 0, 50)], REQ_DDL)
    with pytest.raises(Exception):
        L.stage(lake, req, mode="FAILFAST")[entity].collect()
    wh = Warehouse(spark, f"{work}/wh2")
    failed = L.load(wh, L.stage(lake, req), req).collect()
    assert [(r.keyword, r.day) for r in failed] == [("spark", DAY)]
    assert wh.count("fact_tweets") == 0


def test_counter_overflow_fails_batch(spark, work):
    lake = Lake(spark, f"{work}/lake")
    leaf = f"{work}/lake/tweets/keyword=spark/day=2023-02-14"
    os.makedirs(leaf)
    with open(os.path.join(leaf, "part-0.json"), "w") as fh:
        # Made-up staged post whose counter does not fit 32 bits.
        fh.write('{"id": "1625000000000000001", "author_id": "11", '
                 '"created_at": "2023-02-14T00:00:00.000Z", "text": "spark", '
                 '"public_metrics": {"like_count": 3000000000}}\n')
    req = spark.createDataFrame([("spark", DAY, 0, 50)], REQ_DDL)
    wh = Warehouse(spark, f"{work}/wh")
    failed = L.load(wh, L.stage(lake, req), req).collect()
    assert len(failed) == 1 and wh.count("fact_tweets") == 0


def test_null_key_fails_insert(spark, work):
    wh = Warehouse(spark, f"{work}/wh")
    df = spark.createDataFrame([(None, "x", "y", "z")], "place_id string, country string, "
                               "full_name string, place_type string")
    with pytest.raises(Exception):
        wh.insert_new("dim_places", df)
