"""Jobs over stored search response pages: flattening and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.sources import archive
from keyday.sources.pages import data_size, flatten_places, flatten_tweets, flatten_users

PAGE_FLATTEN_TWEETS_SQL = """
WITH e AS (SELECT run_id, page_no, keyword, day, unnest(data) AS t FROM collector_pages)
SELECT run_id, page_no, keyword, day, t.id, t.author_id, t.created_at, t.text,
       t.possibly_sensitive, t.geo.place_id AS place_id,
       t.public_metrics.impression_count AS impression_count
FROM e
"""

PAGE_FLATTEN_USERS_SQL = """
WITH e AS (SELECT run_id, page_no, keyword, day, unnest(includes.users) AS u FROM collector_pages)
SELECT run_id, page_no, keyword, day, u.id, u.name, u.location, u.description, u.verified,
       u.verified_type
FROM e
"""

PAGE_FLATTEN_PLACES_SQL = """
WITH e AS (SELECT run_id, page_no, keyword, day, unnest(includes.places) AS p FROM collector_pages)
SELECT run_id, page_no, keyword, day, p.id, p.country, p.full_name, p.place_type, p.geo,
       p.contained_within
FROM e
"""

BATCH_COUNTS_SQL = """
SELECT run_id, min(keyword) AS keyword, min(day) AS day, count(*) AS pages,
       sum(coalesce(len(data), 0))::BIGINT AS tweets
FROM collector_pages GROUP BY run_id
"""

PAGINATION_REPORT_SQL = """
SELECT run_id, min(keyword) AS keyword, min(day) AS day, count(*) AS pages,
       sum(coalesce(len(data), 0))::BIGINT AS tweets,
       coalesce(sum(meta.result_count), 0)::BIGINT AS result_sum,
       arg_max(meta.next_token IS NOT NULL, page_no) AS truncated,
       count(DISTINCT page_no) = count(*) AND min(page_no) = 1 AND max(page_no) = count(*)
         AS complete
FROM collector_pages GROUP BY run_id
"""


def page_flatten_tweets(spark: SparkSession, folder: str) -> DataFrame:
    posts = flatten_tweets(archive.pages(spark, folder))
    return posts.select("run_id", "page_no", "keyword", "day", "id", "author_id",
                        "created_at", "text", "possibly_sensitive",
                        F.col("geo.place_id").alias("place_id"),
                        F.col("public_metrics.impression_count").alias("impression_count"))


def page_flatten_users(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_users(archive.pages(spark, folder)).select(
        "run_id", "page_no", "keyword", "day", "id", "name", "location", "description",
        "verified", "verified_type")


def page_flatten_places(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_places(archive.pages(spark, folder)).select(
        "run_id", "page_no", "keyword", "day", "id", "country", "full_name", "place_type",
        "geo", "contained_within")


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts each collection run received, from its stored pages."""
    return archive.pages(spark, folder).groupBy("run_id").agg(
        F.min("keyword").alias("keyword"), F.min("day").alias("day"),
        F.count(F.lit(1)).alias("pages"), F.sum(data_size()).cast("long").alias("tweets"))


def pagination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: pages, posts, reported counts, cap hit, and missing pages."""
    p = archive.pages(spark, folder)
    return p.groupBy("run_id").agg(
        F.min("keyword").alias("keyword"), F.min("day").alias("day"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(data_size()).cast("long").alias("tweets"),
        F.coalesce(F.sum("meta.result_count"), F.lit(0)).cast("long").alias("result_sum"),
        F.max_by(F.col("meta.next_token").isNotNull(), F.col("page_no")).alias("truncated"),
        ((F.count_distinct("page_no") == F.count(F.lit(1))) & (F.min("page_no") == 1)
         & (F.max("page_no") == F.count(F.lit(1)))).alias("complete"))
