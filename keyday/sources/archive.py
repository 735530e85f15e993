"""Readers for the collector's raw tables.

The raw tables are Parquet: the post archive, account and place records,
stored search response pages, keyword-day requests and the sentiment word
list. Readers only name columns; Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("tweet_archive", "user_archive", "place_archive", "collector_pages",
              "keyword_requests", "lexicon")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_archive")


def users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_archive")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "place_archive")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collector_pages")


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyword_requests")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon")
