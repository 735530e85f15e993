"""The sketch-based estimates hold their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from keyday.jobs import requests as R
from keyday.operators import search
from keyday.sources import archive


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_authors_within_five_percent(spark, name):
    folder = data_dir(name)
    est = {r.keyword_date: r.authors_est
           for r in R.approx_distinct_authors(spark, folder).collect()}
    exact = {r.keyword_date: r.n for r in
             search.request_batches(archive.tweets(spark, folder), archive.requests(spark, folder))
             .groupBy("keyword_date").agg(F.count_distinct("author_id").alias("n")).collect()}
    assert est.keys() == exact.keys() and est
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(est[key] - n) <= allowed, (key, est[key], n)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_impression_percentiles_within_rank_error(spark, name):
    folder = data_dir(name)
    got = {r.keyword_date: r for r in R.approx_impression_percentiles(spark, folder).collect()}
    values = (search.request_batches(archive.tweets(spark, folder),
                                     archive.requests(spark, folder))
              .where(F.col("public_metrics.impression_count").isNotNull())
              .groupBy("keyword_date")
              .agg(F.sort_array(F.collect_list("public_metrics.impression_count")).alias("v"))
              .collect())
    assert len(values) == len(got) and got
    for row in values:
        v, n = row.v, len(row.v)
        out = got[row.keyword_date]
        assert out.n == n
        for q, p in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
            target = math.ceil(q * n)
            # ranks (1-based) at which the reported value sits in the sorted input
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (row.keyword_date, q)
