"""Checks that run before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.functions.columns import METRIC_FIELDS
from keyday.operators.search import latest_per
from keyday.operators.transforms import fact_columns
from keyday.plans.warehouse import Warehouse

# Creation times must be ISO 8601 UTC with milliseconds and a 'Z'.
CREATED_AT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
CREATED_AT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _bad_long(c) -> F.Column:
    return ~c.rlike(r"\A[0-9]+\z") | c.try_cast("long").isNull()


def rejection_reason(posts: DataFrame) -> F.Column:
    """The first reason a load would reject an archive-shaped post, or NULL."""
    pid, author, created = F.col("id"), F.col("author_id"), F.col("created_at")
    metrics = F.col("public_metrics")
    negative = F.lit(False)
    for src, _ in METRIC_FIELDS:
        negative = negative | F.coalesce(metrics.getField(src) < 0, F.lit(False))
    bad_time = (created.isNull() | ~created.rlike(CREATED_AT_SHAPE)
                | F.try_to_timestamp(created, F.lit(CREATED_AT_PATTERN)).isNull())
    return (F.when(pid.isNull() | _bad_long(pid), "bad_id")
            .when(author.isNotNull() & _bad_long(author), "bad_author")
            .when(bad_time, "bad_time")
            .when(negative, "bad_count"))


def quarantine_split(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with a ``reason`` column)."""
    tagged = posts.withColumn("reason", rejection_reason(posts))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def load_passing(wh: Warehouse, posts: DataFrame, quarantine: str) -> DataFrame:
    """Store the posts that pass as facts, each at its latest fetch, and the rest under ``quarantine``.

    Returns the rejected rows with their reasons, as stored.
    """
    passing, rejected = quarantine_split(posts)
    rejected.write.parquet(quarantine)
    latest = latest_per(passing.withColumn("_key", F.col("id").cast("long")), ["_key"])
    wh.insert_new("fact_tweets", fact_columns(latest).withColumn("day", F.to_date("dt")))
    return wh.spark.read.schema(rejected.schema).parquet(quarantine)
