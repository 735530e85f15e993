"""Properties of the insert-only load over generated archives: loading again
changes nothing, stored keys stay unique, every index row has a fact, and the
facts are exactly the posts the requests find."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyday.plans import load as L
from keyday.plans.warehouse import Warehouse
from keyday.sources.lake import Lake
from test_loads import BASE, DAY, PLACE_DDL, REQ_DDL, USER_DDL, tweet
from test_search import ARCHIVE_DDL

DAYS = [DAY, DAY + dt.timedelta(days=1)]
FETCHES = [dt.datetime(2023, 2, 16, h, tzinfo=dt.timezone.utc) for h in (1, 7)]
# Made-up post texts: some hold a keyword, some only a longer word containing it.
TEXTS = ["spark it", "Rain and SPARK", "sparkle only", "no match", "#rain!", ""]

posts = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["11", "12", None]),
              st.sampled_from(DAYS), st.sampled_from(TEXTS), st.sampled_from(FETCHES),
              st.integers(0, 5000)),
    min_size=1, max_size=12)


def _archive(drawn):
    rows, seen = [], {}
    for n, author, day, text, fetched, impressions in drawn:
        # A post keeps its author, creation time and text across fetches.
        author, day, text = seen.setdefault(n, (author, day, text))
        created = f"{day.isoformat()}T{n:02d}:00:00.000Z"
        rows.append(tweet(n, author, created, text, None, "p1" if n % 2 else None, 1,
                          impressions, fetched))
    return rows


def _expected_ids(rows):
    found = set()
    for r in rows:
        words = {w.strip("#!").lower() for w in r[3].split()}
        if {"spark", "rain"} & words and r[2][:10] in {d.isoformat() for d in DAYS}:
            found.add(int(r[0]))
    return found


def _snapshot(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr)
            for t in ("fact_tweets", "mapping_table", "dim_users", "dim_places")}


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(drawn=posts)
def test_load_is_idempotent_and_keys_stay_unique(spark, drawn):
    work = tempfile.mkdtemp(prefix="keyday-prop-")
    rows = _archive(drawn)
    tweets = spark.createDataFrame(rows, ARCHIVE_DDL)
    users = spark.createDataFrame(
        [("11", "eleven", None, None, False, "none", FETCHES[0]),
         ("12", "twelve", None, None, None, None, FETCHES[0])], USER_DDL)
    places = spark.createDataFrame([("p1", "Norway", "Oslo", "city", None, None)], PLACE_DDL)
    req = spark.createDataFrame(
        [(k, d, i, 50) for i, k in enumerate(["spark", "rain"]) for d in DAYS], REQ_DDL)
    lake, wh = Lake(spark, f"{work}/lake", fresh=True), Warehouse(spark, f"{work}/wh")
    L.land(lake, L.collect(tweets, users, places, req, f"{work}/run", cap=False), req)
    L.load(wh, L.stage(lake, req), req)
    once = _snapshot(wh)
    L.load(wh, L.stage(lake, req), req)
    assert _snapshot(wh) == once

    fact_ids = [r[0] for r in once["fact_tweets"]]
    assert len(fact_ids) == len(set(fact_ids))
    assert sorted(i - BASE for i in fact_ids) == sorted(i - BASE for i in _expected_ids(rows))
    index = once["mapping_table"]
    assert len(index) == len(set(index))
    assert {r[0] for r in index} <= set(fact_ids)
    user_ids = [r[0] for r in once["dim_users"]]
    assert len(user_ids) == len(set(user_ids))
