"""Stored search response pages split into entity rows.

A response page holds a list of posts, the accounts and places they refer to,
and a pagination cursor. Flattening is a map-only ``inline`` per list; pages
whose list is NULL contribute no rows, and repeats across pages are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEYS = ["run_id", "page_no", "keyword", "day"]


def flatten_tweets(pages: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per post element of every page's ``data`` (plus ``keep`` page columns)."""
    return pages.select(*PAGE_KEYS, *keep, F.inline("data"))


def flatten_users(pages: DataFrame) -> DataFrame:
    """One row per account element of every page's ``includes.users``."""
    return pages.select(*PAGE_KEYS, F.inline("includes.users"))


def flatten_places(pages: DataFrame) -> DataFrame:
    """One row per place element of every page's ``includes.places``."""
    return pages.select(*PAGE_KEYS, F.inline("includes.places"))


def data_size(c: str = "data") -> F.Column:
    """Elements of a list column, NULL counting as 0."""
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c))


def first_copies(pages: DataFrame, records: str) -> DataFrame:
    """One row per id and keyword-day whose pages list it in ``records``.

    Every keyword-day gets the same copy: that of the page fetched first (then
    the least run, page and list position).
    """
    found = pages.select("keyword", "day", "fetched_at", "run_id", "page_no",
                         F.posexplode(records).alias("at", "record"))
    first = F.min_by("record", F.struct("fetched_at", "run_id", "page_no", "at"))
    return (found.groupBy("record.id")
            .agg(first.alias("record"), F.collect_set(F.struct("keyword", "day")).alias("batches"))
            .select("record", F.explode("batches").alias("batch")).select("record.*", "batch.*"))
