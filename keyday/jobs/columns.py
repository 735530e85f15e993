"""Row-wise jobs over the raw tables: each load rule as its own column.

These are narrow, map-only projections (no shuffle): the typed casts, flags
and extracts the loads apply, exposed one by one so each rule can be checked
on the whole archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.functions.columns import (
    day_format, edited_flag, id_cast, keyword_date_key, metric_columns,
    place_id_extract, sensitive_cast, strict_long, text_length, timestamp_parse,
    verified_flag,
)
from keyday.jobs import DEFAULT_DAY
from keyday.operators import search
from keyday.operators.transforms import fact_columns, places_transform, users_transform
from keyday.sources import archive

ID_CAST_SQL = """
SELECT id, CAST(id AS BIGINT) AS tweet_id, CAST(author_id AS BIGINT) AS user_id
FROM tweet_archive
"""

SENSITIVE_CAST_SQL = "SELECT id, possibly_sensitive FROM tweet_archive"

VERIFIED_FLAG_SQL = """
SELECT id, CASE WHEN verified = false THEN false ELSE true END AS verified FROM user_archive
"""

TIMESTAMP_PARSE_SQL = """
SELECT id, created_at, strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS dt
FROM tweet_archive
"""

DAY_FORMAT_SQL = "SELECT id, substr(created_at, 1, 10) AS day_text FROM tweet_archive"

PLACE_ID_EXTRACT_SQL = "SELECT id, geo.place_id AS place_id FROM tweet_archive"

METRICS_EXTRACT_SQL = """
SELECT id, public_metrics.retweet_count AS retweet_cnt, public_metrics.reply_count AS reply_cnt,
       public_metrics.like_count AS like_cnt, public_metrics.quote_count AS quote_cnt,
       public_metrics.impression_count AS impression_cnt
FROM tweet_archive
"""

EDITED_FLAG_SQL = """
SELECT id, coalesce(length(edit_history_tweet_ids[2]) > 0, false) AS is_edited FROM tweet_archive
"""

TEXT_LENGTH_SQL = "SELECT id, CAST(length(text) AS INTEGER) AS len FROM tweet_archive"

FIELD_SELECT_SQL = """
SELECT id, author_id, created_at, text, possibly_sensitive, geo, edit_history_tweet_ids,
       public_metrics
FROM tweet_archive
"""

DAY_WINDOW_SQL = """
SELECT id, created_at, collected_at FROM tweet_archive
WHERE created_at >= '2026-03-14T00:00:00.000Z' AND created_at < '2026-03-15T00:00:00.000Z'
"""

TRAILING_WINDOW_SQL = """
SELECT id, created_at, collected_at FROM tweet_archive
WHERE created_at >= '2026-03-14T06:00:00.000Z'
"""

FACT_TRANSFORM_SQL = """
SELECT CAST(id AS BIGINT) AS tweet_id, possibly_sensitive,
       strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS dt,
       geo.place_id AS place_id, CAST(author_id AS BIGINT) AS user_id,
       coalesce(length(edit_history_tweet_ids[2]) > 0, false) AS is_edited, text,
       public_metrics.retweet_count AS retweet_cnt, public_metrics.reply_count AS reply_cnt,
       public_metrics.like_count AS like_cnt, public_metrics.quote_count AS quote_cnt,
       public_metrics.impression_count AS impression_cnt
FROM tweet_archive
"""

USERS_TRANSFORM_SQL = """
SELECT CAST(id AS BIGINT) AS user_id, location AS user_location, name AS username,
       CASE WHEN verified = false THEN false ELSE true END AS verified, verified_type,
       description AS user_description
FROM user_archive
"""

PLACES_TRANSFORM_SQL = """
SELECT id AS place_id, country, full_name, place_type FROM place_archive
"""

KEYWORD_DATE_KEY_SQL = """
SELECT keyword, day, keyword || '_' || strftime(day, '%Y-%m-%d') AS keyword_date
FROM keyword_requests
"""


def id_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Post and author ids as exact 64-bit integers; bad ids fail the job."""
    return archive.tweets(spark, folder).select(
        "id", id_cast("id").alias("tweet_id"),
        strict_long("author_id", "author id").alias("user_id"))


def sensitive_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select(
        "id", sensitive_cast("possibly_sensitive").alias("possibly_sensitive"))


def verified_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.users(spark, folder).select("id", verified_flag("verified").alias("verified"))


def timestamp_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select(
        "id", "created_at", timestamp_parse("created_at").alias("dt"))


def day_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select(
        "id", day_format(timestamp_parse("created_at")).alias("day_text"))


def place_id_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select("id", place_id_extract("geo").alias("place_id"))


def metrics_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select("id", *metric_columns("public_metrics"))


def edited_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select(
        "id", edited_flag("edit_history_tweet_ids").alias("is_edited"))


def text_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets(spark, folder).select("id", text_length("text").alias("len"))


def field_select_job(spark: SparkSession, folder: str) -> DataFrame:
    return search.field_select(archive.tweets(spark, folder))


def day_window_job(spark: SparkSession, folder: str, day=DEFAULT_DAY) -> DataFrame:
    """Archive rows created on one UTC day, whenever they were fetched."""
    return search.on_day(archive.tweets(spark, folder), day).select(
        "id", "created_at", "collected_at")


def trailing_window_job(spark: SparkSession, folder: str,
                        as_of: str = "2026-03-15T06:00:00Z") -> DataFrame:
    """Archive rows created in the 24 hours before ``as_of`` or later."""
    return search.trailing_window(archive.tweets(spark, folder), as_of).select(
        "id", "created_at", "collected_at")


def fact_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_columns(archive.tweets(spark, folder))


def users_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    return users_transform(archive.users(spark, folder))


def places_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    return places_transform(archive.places(spark, folder))


def keyword_date_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive.requests(spark, folder).select(
        "keyword", "day", keyword_date_key("keyword", "day").alias("keyword_date"))
