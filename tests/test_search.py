"""Keyword matching, day windows and the result cap, on rows built here."""

import datetime as dt
from collections import Counter

import pandas as pd
import regex
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from keyday.operators import search
from keyday.sources import archive

ARCHIVE_DDL = ("id string, author_id string, created_at string, text string, "
               "possibly_sensitive boolean, lang string, is_retweet boolean, is_reply boolean, "
               "geo struct<place_id:string>, edit_history_tweet_ids array<string>, "
               "public_metrics struct<retweet_count:int,reply_count:int,like_count:int,"
               "quote_count:int,impression_count:int>, collected_at timestamp")

T0 = dt.datetime(2026, 3, 20, 12, 0, tzinfo=dt.timezone.utc)


def post(i, text, created="2026-03-14T10:00:00.000Z", lang="en", rt=False, reply=False,
         collected=T0, impressions=1):
    return (str(1000 + i), "7", created, text, None, lang, rt, reply, None, [str(1000 + i)],
            (0, 0, 0, 0, impressions), collected)


# Made-up post texts covering spellings the matcher must accept or reject.
TEXTS = {
    0: "#Quorvel is here",
    1: "QUORVEL!",
    2: "@quorvel hi",
    3: "prequorvel only",
    4: "quorvels plural",
    5: "ember-ai launch",
    6: "emberai joined",
    7: "AI by Ember",
    8: "quörvel accented",
    9: "",
    10: "glint_os and 007",
    11: "glint os",
}


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame([post(i, t) for i, t in TEXTS.items()], ARCHIVE_DDL)


def _matched(posts, keywords, join=False):
    spark = posts.sparkSession
    kw = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    if join:
        out = search._join_match(posts, search.keyword_tokens(kw), "text")
    else:
        out = search.match_keywords(posts, kw)
    return sorted((r.keyword, int(r.id) - 1000) for r in out.collect())


def test_token_rules(posts):
    got = _matched(posts, ["Quorvel", "ember ai", "glint_os", "007", "nothing here"])
    assert got == sorted([("Quorvel", 0), ("Quorvel", 1), ("Quorvel", 2),
                          ("ember ai", 5), ("ember ai", 7),
                          ("glint_os", 10), ("007", 10)])


def test_join_path_equals_inline_path(posts):
    kws = ["Quorvel", "ember ai", "glint_os", "007", "os"]
    assert _matched(posts, kws, join=True) == _matched(posts, kws)


def test_search_filters_language_and_kind(spark):
    rows = [post(0, "Quorvel"), post(1, "Quorvel", lang="de"), post(2, "Quorvel", rt=True),
            post(3, "Quorvel", reply=True)]
    df = search.searchable(spark.createDataFrame(rows, ARCHIVE_DDL))
    assert [r.id for r in df.collect()] == ["1000"]


def test_day_window_bounds(spark):
    rows = [post(0, "x", "2026-03-13T23:59:59.999Z"), post(1, "x", "2026-03-14T00:00:00.000Z"),
            post(2, "x", "2026-03-14T23:59:59.987Z"), post(3, "x", "2026-03-15T00:00:00.000Z")]
    df = search.on_day(spark.createDataFrame(rows, ARCHIVE_DDL), "2026-03-14")
    assert sorted(r.id for r in df.collect()) == ["1001", "1002"]


def test_latest_per_keeps_newest_fetch(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [post(0, "x", impressions=5), post(0, "x", impressions=9, collected=later),
            post(0, "x", impressions=9, collected=later)]
    out = search.latest_per(spark.createDataFrame(rows, ARCHIVE_DDL), ["id"]).collect()
    assert len(out) == 1 and out[0].public_metrics.impression_count == 9


def test_result_cap_matches_pandas(spark):
    folder = data_dir("sf0.01")
    batches = search.request_batches(archive.tweets(spark, folder),
                                     archive.requests(spark, folder))
    got = search.result_cap(batches, 7, ["keyword", "day"], salt_buckets=3).select(
        "keyword", "day", F.col("id").cast("long").alias("tid"), "rank").toPandas()
    pdf = batches.select("keyword", "day", "created_at",
                         F.col("id").cast("long").alias("tid")).toPandas()
    pdf = pdf.sort_values(["created_at", "tid"], ascending=False)
    pdf["rank"] = pdf.groupby(["keyword", "day"]).cumcount() + 1
    exp = pdf[pdf["rank"] <= 7][["keyword", "day", "tid", "rank"]]
    key = ["keyword", "day", "tid"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)


@pytest.mark.parametrize("cap", [1, 7, 1200])
def test_near_cap_loses_no_newest_post(spark, cap):
    """A busy and a quiet group, posts of equal seconds and repeated fetches."""
    made = [("busy" if n % 5 else "quiet", str(n), f"2026-03-13T08:{n * 7 % 60:02d}:{n % 50:02d}.{n % 3}00Z", fetch)
            for n in range(3000) for fetch in range(1 + (n % 4 == 0))]
    posts = spark.createDataFrame(made, "keyword string, id string, created_at string, collected_at int")
    caps = spark.createDataFrame([("busy", cap), ("quiet", cap)], "keyword string, _cap int")
    near = search.near_cap(posts, caps, ["keyword"])
    got = {(r.keyword, r.id) for r in search.result_cap(search.latest_per(near, ["keyword", "id"]), cap, ["keyword"]).collect()}
    want = set()
    for group in ("busy", "quiet"):
        own = sorted({(at, int(i)) for k, i, at, _ in made if k == group}, reverse=True)
        want |= {(group, str(i)) for _, i in own[:cap]}
    assert got == want
    seconds = Counter(at[:19] for k, at in {(k, i, at): (k, at) for k, i, at, _ in made}.values() if k == "busy")
    assert near.where("keyword = 'busy'").select("id").distinct().count() < cap + max(seconds.values())


def test_on_days_keeps_only_listed_days(spark):
    rows = [post(0, "x", "2026-03-13T08:00:00.000Z"), post(1, "x", "2026-03-14T08:00:00.000Z"),
            post(2, "x", "2026-03-15T23:59:59.999Z"), post(3, "x", "2026-03-16T00:00:00.000Z")]
    df = search.on_days(spark.createDataFrame(rows, ARCHIVE_DDL),
                        [dt.date(2026, 3, 15), dt.date(2026, 3, 13)])
    assert sorted(r.id for r in df.collect()) == ["1000", "1002"]
    assert search.on_days(spark.createDataFrame(rows, ARCHIVE_DDL), []).count() == 0


def _brute_force_request_posts(tweets, requests):
    """Every (keyword, day, id, collected_at) a request finds, in plain Python."""
    token = regex.compile(r"[\p{L}\p{Nd}_]+")
    wanted = {(r["keyword"], r["day"]) for _, r in requests.iterrows()}
    ktoks = {k: set(token.findall(k.lower())) for k, _ in wanted}
    out = set()
    for _, t in tweets.iterrows():
        if t["lang"] != "en" or t["is_retweet"] or t["is_reply"]:
            continue
        day = dt.date.fromisoformat(t["created_at"][:10])
        toks = set(token.findall(t["text"].lower()))
        for k, kt in ktoks.items():
            if (k, day) in wanted and kt and kt <= toks:
                out.add((k, day, t["id"], t["collected_at"]))
    return out


def test_request_posts_match_brute_force_on_odd_rows(spark):
    folder = data_dir("odd")
    tweets = archive.tweets(spark, folder)
    requests = archive.requests(spark, folder)
    got = {(r.keyword, r.day, r.id, r.collected_at.replace(tzinfo=None))
           for r in search.request_posts(tweets, requests).collect()}
    tp = tweets.select("id", "text", "created_at", "lang", "is_retweet", "is_reply",
                       "collected_at").toPandas()
    tp["collected_at"] = [c.to_pydatetime().replace(tzinfo=None) for c in tp["collected_at"]]
    exp = _brute_force_request_posts(tp, requests.select("keyword", "day").toPandas())
    assert got == exp and len(got) > 0
