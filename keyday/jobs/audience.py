"""Who posts about the tracked keywords, and how their posts add up along every dimension."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.functions.columns import place_id_extract, strict_long
from keyday.jobs.requests import REQUEST_POSTS_SQL
from keyday.operators import search
from keyday.operators.sizing import broadcast_if_small
from keyday.operators.transforms import canonical_places
from keyday.sources import archive

ENGAGEMENT_CUBE_SQL = REQUEST_POSTS_SQL + """
, place AS (
  SELECT id, country FROM place_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY full_name NULLS FIRST, country NULLS FIRST,
          place_type NULLS FIRST) = 1
),
author AS (
  SELECT id, coalesce(verified, true) AS verified FROM user_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, coalesce(verified, true)) = 1
),
p AS (
  SELECT b.keyword, b.day, b.id, place.country, author.verified,
         coalesce(b.public_metrics.impression_count, 0) AS views
  FROM batch b LEFT JOIN place ON b.geo.place_id = place.id LEFT JOIN author ON b.author_id = author.id
),
once AS (SELECT DISTINCT day, id, country, verified, views FROM p)
SELECT concat_ws(',', 'keyword', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(verified) = 0 THEN 'verified' END) AS split_by,
       keyword, day, country, verified, count(*) AS tweets, CAST(sum(views) AS BIGINT) AS impressions
FROM p GROUP BY keyword, CUBE (day, country, verified)
UNION ALL
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(verified) = 0 THEN 'verified' END),
       NULL, day, country, verified, count(*), CAST(sum(views) AS BIGINT)
FROM once GROUP BY CUBE (day, country, verified) HAVING count(*) > 0
"""

AUTHOR_RETENTION_SQL = REQUEST_POSTS_SQL + """
, active AS (SELECT DISTINCT keyword, CAST(author_id AS BIGINT) AS author, day FROM rp WHERE author_id IS NOT NULL),
since AS (SELECT *, min(day) OVER (PARTITION BY keyword, author) AS first_day FROM active),
counted AS (
  SELECT keyword, first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS authors
  FROM since GROUP BY ALL
)
SELECT *, authors / max(authors) OVER (PARTITION BY keyword, first_day) AS share FROM counted
"""


def engagement_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and impressions by keyword, day, country and verification, with every subtotal.

    A post that several keywords found counts once wherever keyword isn't split, so
    those subtotals come from a table with one row per post. Each table is grouped in
    one pass, with sums taken before the shuffle.
    """
    places = broadcast_if_small(canonical_places(archive.places(spark, folder)).select(F.col("id").alias("place_id"), "country"))
    flag = F.coalesce("verified", F.lit(True))
    authors = archive.users(spark, folder).groupBy(F.col("id").alias("author_id")).agg(
        F.min_by(flag, F.struct(-F.unix_micros("collected_at"), flag)).alias("verified"))
    posts = (search.request_batches(archive.tweets(spark, folder), archive.requests(spark, folder))
             .select("keyword", "day", "id", "author_id", place_id_extract("geo").alias("place_id"),
                     F.coalesce("public_metrics.impression_count", F.lit(0)).alias("views"))
             .join(places, "place_id", "left").join(broadcast_if_small(authors), "author_id", "left"))

    def split(rows: DataFrame, always: list[str]) -> DataFrame:
        names = ["day", "country", "verified"]
        sets = [[*always, *some] for n in range(len(names) + 1) for some in combinations(names, n)]
        told = [F.when(F.grouping(n) == 0, n) for n in [*always, *names]]
        return rows.groupingSets(sets, *always, *names).agg(
            F.concat_ws(",", *told).alias("split_by"), F.count(F.lit(1)).alias("tweets"), F.sum("views").alias("impressions"))

    once = posts.select("day", "id", "country", "verified", "views").distinct()
    columns = ["split_by", "keyword", "day", "country", "verified", "tweets", "impressions"]
    whole = split(once, []).withColumn("keyword", F.lit(None).cast("string")).where("tweets > 0")
    return split(posts, ["keyword"]).select(*columns).unionByName(whole.select(*columns))


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and first day of posting, how many accounts post again so many days later."""
    found = search.request_posts(archive.tweets(spark, folder), archive.requests(spark, folder))
    active = (found.where(F.col("author_id").isNotNull())
              .select("keyword", strict_long("author_id", "author id").alias("author"), "day").distinct())
    since = active.withColumn("first_day", F.min("day").over(Window.partitionBy("keyword", "author")))
    counted = (since.groupBy("keyword", "first_day", F.date_diff("day", "first_day").alias("days_after"))
               .agg(F.count(F.lit(1)).alias("authors")))
    # All of a group are active on its first day, so the largest count is the group's size.
    size = F.max("authors").over(Window.partitionBy("keyword", "first_day"))
    return counted.withColumn("share", F.col("authors") / size)
