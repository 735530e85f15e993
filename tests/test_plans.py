"""Physical plans: filters reach the scan, no Python runs, small sides broadcast."""

import contextlib
import io

from helpers import data_dir
from keyday.jobs import requests, slices, stored


def plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_slice_filters_reach_parquet_scan(spark):
    text = plan(slices.keyword_day_tweets(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(created_at,2026-03-14)" in text
    assert "LessThan(created_at,2026-03-15)" in text
    assert "EqualTo(lang,en)" in text


def test_no_python_in_hot_paths(spark):
    folder = data_dir("sf0.001")
    for df in (slices.sentiment_scores(spark, folder), requests.keyword_day_summary(spark, folder),
               stored.country_counts(spark, folder)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_requests_and_places_are_broadcast(spark):
    text = plan(requests.keyword_day_counts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    text = plan(stored.country_counts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text


def test_slice_scan_reads_only_needed_columns(spark):
    text = plan(slices.keyword_day_ids(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "public_metrics" not in scan and "edit_history" not in scan and "geo" not in scan


def test_batch_checks_read_only_their_lake_partitions(spark):
    import datetime as dt
    import tempfile

    from keyday.plans import load as L
    from keyday.sources.lake import Lake

    day = dt.date(2026, 3, 14)
    rows = spark.createDataFrame(
        [("1", "a", day), ("2", "b", day), ("3", "a", dt.date(2026, 3, 15))],
        "id string, keyword string, day date")
    lake = Lake(spark, tempfile.mkdtemp(prefix="keyday-plan-"), fresh=True)
    lake.write("tweets", rows, rows.select("keyword", "day"))
    request = spark.createDataFrame([("a", day)], "keyword string, day date")
    report = L.check_landed(lake, request)
    scan = [line for line in plan(report).splitlines() if "PartitionFilters" in line][0]
    assert "= a)" in scan and "= 2026-03-14)" in scan
    assert [(r.keyword, r.n_rows) for r in report.collect()] == [("a", 1)]


def test_request_jobs_scan_only_requested_days(spark):
    text = plan(requests.keyword_day_counts(spark, data_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "lang" in line][0]
    assert "GreaterThanOrEqual(created_at," in scan and "LessThan(created_at," in scan
