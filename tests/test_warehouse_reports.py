"""Reports from the stored warehouse equal those computed from the archive."""

import datetime as dt
import uuid

import pytest

from helpers import data_dir, duck, rows_of
from keyday.jobs import loads, slices, warehouse_reports
from keyday.jobs.requests import keyword_day_sentiment
from keyday.plans.quality import load_passing
from keyday.plans.warehouse import Warehouse
from keyday.schemas import STAGING_TABLES
from keyday.session import new_work_dir, shared_root
from keyday.sources import archive

FOLDER = data_dir("sf0.001")
SLICES = [("Quorvel", "2026-03-14"), ("skyrail", "2026-03-13")]


def loaded(spark):
    """A warehouse with the posts of two keywords on two days."""
    asked = spark.createDataFrame([(k, dt.date.fromisoformat(d), 0, 50) for k in ("Quorvel", "skyrail")
                                   for d in ("2026-03-13", "2026-03-14")],
                                  "keyword string, day date, position int, max_page int")
    return loads.run_batches(spark, FOLDER, asked, new_work_dir(spark, "report-test"), cap=False)[1]


@pytest.fixture(scope="module")
def wh(spark):
    return loaded(spark)


@pytest.fixture(scope="module")
def report(spark, wh):
    rows = warehouse_reports.keyword_day_report(wh, archive.lexicon(spark, FOLDER)).collect()
    return {r.keyword_date: r for r in rows}


def test_report_has_every_indexed_keyword_day(wh, report):
    index = wh.read("mapping_table").groupBy("keyword_date").count()
    assert {r.keyword_date: r["count"] for r in index.collect()} == {k: r.tweets for k, r in report.items()}


@pytest.mark.parametrize("keyword, day", SLICES)
def test_report_equals_the_archive_analyses(spark, report, keyword, day):
    row = report[f"{keyword}_{day}"]
    flags = {r.possibly_sensitive: r.cnt for r in slices.sensitive_counts(spark, FOLDER, keyword, day).collect()}
    assert (row.sensitive, row.not_sensitive) == (flags.get(True, 0), flags.get(False, 0))
    top = slices.top_impressions(spark, FOLDER, keyword, day).orderBy("rank").collect()
    assert row.top_tweets == [r.tweet_id for r in top]
    places = slices.slice_country_counts(spark, FOLDER, keyword, day).collect()
    places.sort(key=lambda r: (-r.cnt, r.country is None, r.country or ""))
    assert row.top_countries == [r.country for r in places[:10]]
    for column, job in (("impression_bins", slices.impression_histogram), ("length_bins", slices.length_histogram),
                        ("pos_bins", slices.positive_histogram), ("neg_bins", slices.negative_histogram)):
        assert row[column] == [r.cnt for r in job(spark, FOLDER, keyword, day).orderBy("bin").collect()], column


@pytest.mark.parametrize("keyword, day", SLICES)
def test_indexed_posts_are_the_slice_and_read_one_day(spark, wh, keyword, day):
    posts = warehouse_reports.indexed_posts(wh, keyword, day)
    assert rows_of(posts) == rows_of(slices.keyword_day_tweets(spark, FOLDER, keyword, day))
    assert rows_of(slices.most_viewed(posts)) == rows_of(slices.top_impressions(spark, FOLDER, keyword, day))
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("(day#") and all(day in part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:])


def test_removing_an_unknown_or_removed_keyword_changes_nothing(spark):
    wh = loaded(spark)
    tables = ("mapping_table", "fact_tweets", "dim_users", "dim_places")
    assert all(r.removed == 0 for r in warehouse_reports.remove_keyword(wh, "Skyrail").collect())
    removed = warehouse_reports.remove_keyword(wh, "skyrail").collect()
    assert removed[0].removed > 0 and [wh.count(t) for t in tables] == [r.rows_after for r in removed]
    assert all(r.removed == 0 for r in warehouse_reports.remove_keyword(wh, "skyrail").collect())
    facts = wh.read("fact_tweets")
    assert facts.join(wh.read("mapping_table"), "tweet_id", "left_anti").isEmpty()
    assert wh.read("mapping_table").join(facts, "tweet_id", "left_anti").isEmpty()


def test_histogram_jobs_count_the_slice(spark):
    """Each histogram against NumPy over values that SQL takes from the archive."""
    import numpy as np

    values = [r[:2] for r in duck(FOLDER).sql(
        slices.KEYWORD_DAY_TWEETS_SQL.replace("SELECT * FROM slice", "SELECT impression_cnt, length(text) FROM slice")
    ).fetchall()]
    seen = [v for v, _ in values if v is not None and v < 2000]
    for job, expected in ((slices.impression_histogram, seen), (slices.length_histogram, [n for _, n in values])):
        counts, edges = np.histogram(expected, 50)
        got = job(spark, FOLDER).orderBy("bin").collect()
        assert [r.cnt for r in got] == counts.tolist()
        assert [r.bin_lo for r in got] == pytest.approx(edges[:-1].tolist())
    scores = slices.sentiment_scores(spark, FOLDER)
    for job, column in ((slices.positive_histogram, "pos_score"), (slices.negative_histogram, "neg_score")):
        counts, _ = np.histogram([r[column] for r in scores.collect()], 50)
        assert [r.cnt for r in job(spark, FOLDER).orderBy("bin").collect()] == counts.tolist()


def test_keyword_day_sentiment_averages_the_slice_scores(spark):
    got = {r.keyword_date: r for r in keyword_day_sentiment(spark, FOLDER).collect()}
    for keyword, day in SLICES:
        scores = slices.sentiment_scores(spark, FOLDER, keyword, day).collect()
        row = got[f"{keyword}_{day}"]
        assert row.tweets == len(scores)
        assert row.avg_pos == pytest.approx(sum(r.pos_score for r in scores) / len(scores))
        assert row.avg_neg == pytest.approx(sum(r.neg_score for r in scores) / len(scores))


def test_staged_posts_hold_the_landed_values(spark):
    staged = {r.id: r for r in loads.stage_json(spark, FOLDER).collect()}
    posts = {r.id: r for r in slices.slice_posts(archive.tweets(spark, FOLDER), "Quorvel", "2026-03-14").collect()}
    assert staged.keys() == posts.keys()
    for id, row in staged.items():
        post = posts[id]
        assert (row.keyword, row.text, row.author_id, row.created_at, row.possibly_sensitive) == (
            "Quorvel", post.text, post.author_id, post.created_at, post.possibly_sensitive)
        assert (row.geo is None) == (post.geo is None)
        assert f'"like_count":{post.public_metrics.like_count}' in row.public_metrics


def test_created_tables_have_their_columns(spark):
    rows = loads.create_tables(spark, FOLDER).collect()
    columns = {}
    for r in sorted(rows, key=lambda r: (r.table_name, r.position)):
        columns.setdefault(r.table_name, []).append(f"{r.column_name} {r.data_type}")
    assert len(columns) == 7
    assert columns["mapping_table"] == ["tweet_id bigint", "keyword_date string"]
    assert columns["dim_users"] == ["user_id bigint", "user_location string", "username string", "verified boolean",
                                    "verified_type string", "user_description string"]
    assert columns["fact_tweets"][:3] == ["tweet_id bigint", "possibly_sensitive boolean", "dt timestamp_ntz"]


def test_staging_tables_switch_together(spark):
    wh = Warehouse(spark, f"{shared_root(spark)}/staging-{uuid.uuid4().hex[:12]}")

    def batch(value):
        return {name: spark.createDataFrame([(None,) * len(schema)], schema).fillna(value)
                for name, schema in STAGING_TABLES.items()}

    wh.restage(batch("first"))
    broken = batch("second")
    broken["staging_places"] = broken["staging_places"].drop("id")
    with pytest.raises(Exception):
        wh.restage(broken)
    assert [wh.read(t).first().id for t in STAGING_TABLES] == ["first"] * 3
    wh.restage(batch("third"))
    assert [[r.id for r in wh.read(t).collect()] for t in STAGING_TABLES] == [["third"]] * 3


def test_quarantine_keeps_bad_rows_out_of_the_facts(spark):
    posts = archive.tweets(spark, FOLDER).limit(4).collect()
    bad = [posts[0].asDict() | {"id": "12x"}, posts[1].asDict() | {"created_at": "yesterday"}]  # made up for the test
    rows = spark.createDataFrame([*(r.asDict() for r in posts[2:]), *bad], archive.tweets(spark, FOLDER).schema)
    root = f"{shared_root(spark)}/quarantine-{uuid.uuid4().hex[:12]}"
    wh = Warehouse(spark, root)
    rejected = load_passing(wh, rows, f"{root}/rejected")
    assert sorted(r.reason for r in rejected.collect()) == ["bad_id", "bad_time"]
    assert {r.tweet_id for r in wh.read("fact_tweets").collect()} == {int(r.id) for r in posts[2:]}
