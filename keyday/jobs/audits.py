"""Data-quality audits of the raw tables and the pre-load validation.

The warehouse promises unique keys but nothing enforces them, and the raw
tables are fetched repeatedly. These jobs measure repeats and dangling or
malformed values before a load, and set aside rows a load would reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.operators.transforms import latest_profiles
from keyday.plans.quality import load_passing
from keyday.plans.warehouse import Warehouse
from keyday.session import new_work_dir
from keyday.sources import archive

KEY_UNIQUENESS_SQL = """
SELECT 'tweet_archive' AS table_name, 'id' AS key_column, count(*) AS n_rows,
       count(DISTINCT id) AS n_keys, count(*) = count(DISTINCT id) AND count(id) = count(*) AS ok
FROM tweet_archive
UNION ALL SELECT 'user_archive', 'id', count(*), count(DISTINCT id),
       count(*) = count(DISTINCT id) AND count(id) = count(*) FROM user_archive
UNION ALL SELECT 'place_archive', 'id', count(*), count(DISTINCT id),
       count(*) = count(DISTINCT id) AND count(id) = count(*) FROM place_archive
UNION ALL SELECT 'lexicon', 'token', count(*), count(DISTINCT token),
       count(*) = count(DISTINCT token) AND count(token) = count(*) FROM lexicon
"""

RAW_DUPLICATE_AUDIT_SQL = """
SELECT 'tweet_archive' AS table_name, (SELECT count(*) FROM tweet_archive) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tweet_archive)) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM tweet_archive) AS distinct_keys,
       (SELECT count(*) FROM (SELECT id FROM tweet_archive GROUP BY id HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'user_archive', (SELECT count(*) FROM user_archive),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM user_archive)),
       (SELECT count(DISTINCT id) FROM user_archive),
       (SELECT count(*) FROM (SELECT id FROM user_archive GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'place_archive', (SELECT count(*) FROM place_archive),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM place_archive)),
       (SELECT count(DISTINCT id) FROM place_archive),
       (SELECT count(*) FROM (SELECT id FROM place_archive GROUP BY id HAVING count(*) > 1))
"""

LATE_ARRIVALS_SQL = """
WITH p AS (
  SELECT id, CAST(substr(min(created_at), 1, 10) AS DATE) AS day,
         min(collected_at) AS first_fetch,
         min(strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS created
  FROM tweet_archive GROUP BY id
)
SELECT day, count(*) AS posts,
       count(*) FILTER (WHERE first_fetch > CAST(day AS TIMESTAMP) + INTERVAL 2 DAY) AS late,
       max(epoch_us(CAST(first_fetch AS TIMESTAMP)) - epoch_us(created)) / 3600000000.0 AS max_delay_hours
FROM p GROUP BY day
"""

BATCH_DEDUPE_SQL = """
SELECT id, name, location, description, verified, verified_type, collected_at
FROM user_archive
QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, name NULLS FIRST,
        location NULLS FIRST, description NULLS FIRST, verified NULLS FIRST,
        verified_type NULLS FIRST) = 1
"""

TWEET_QUARANTINE_SQL = r"""
WITH c AS (
  SELECT id, collected_at,
    CASE
      WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL
        THEN 'bad_id'
      WHEN author_id IS NOT NULL AND (NOT regexp_full_match(author_id, '[0-9]+')
                                      OR TRY_CAST(author_id AS BIGINT) IS NULL)
        THEN 'bad_author'
      WHEN created_at IS NULL
        OR NOT regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
        OR try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL
        THEN 'bad_time'
      WHEN public_metrics.retweet_count < 0 OR public_metrics.reply_count < 0
        OR public_metrics.like_count < 0 OR public_metrics.quote_count < 0
        OR public_metrics.impression_count < 0
        THEN 'bad_count'
    END AS reason
  FROM tweet_archive
)
SELECT id, collected_at, reason FROM c WHERE reason IS NOT NULL
"""


def _key_audit(df: DataFrame, table: str, key: str) -> DataFrame:
    k = F.col(key)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(k).alias("n_keys"),
                  F.count(k).alias("_nonnull")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "n_rows", "n_keys",
        ((F.col("n_rows") == F.col("n_keys"))
         & (F.col("_nonnull") == F.col("n_rows"))).alias("ok"))


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each raw table's natural key is unique and never NULL."""
    parts = [
        _key_audit(archive.tweets(spark, folder), "tweet_archive", "id"),
        _key_audit(archive.users(spark, folder), "user_archive", "id"),
        _key_audit(archive.places(spark, folder), "place_archive", "id"),
        _key_audit(archive.lexicon(spark, folder), "lexicon", "token"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _duplicate_audit(df: DataFrame, table: str) -> DataFrame:
    """Row and key repeats of one table.

    Exact distinct rows need one shuffle of whole rows; map-side partial
    aggregation removes repeats that share a partition before it. The second
    aggregation is per id, so a much-fetched id is pre-combined map-side too.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_row.groupBy("id").agg(F.sum("_c").alias("_rows"),
                                       F.count(F.lit(1)).alias("_distinct"))
    known = F.col("id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.when(known, 1)).alias("distinct_keys"),
        F.count(F.when(known & (F.col("_rows") > 1), 1)).alias("repeated_keys"),
    ).select(F.lit(table).alias("table_name"), "n_rows", "distinct_rows",
             "distinct_keys", "repeated_keys")


def raw_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and repeated ids in the raw post, account and place tables."""
    parts = [
        _duplicate_audit(archive.tweets(spark, folder), "tweet_archive"),
        _duplicate_audit(archive.users(spark, folder), "user_archive"),
        _duplicate_audit(archive.places(spark, folder), "place_archive"),
    ]
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(spark: SparkSession, folder: str, grace_hours: int = 24) -> DataFrame:
    """Per creation day: posts, posts first fetched after the daily run's grace
    period, and the largest first-fetch delay in hours."""
    created_us = F.unix_micros(F.to_timestamp("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    per_post = (archive.tweets(spark, folder)
                .groupBy("id")
                .agg(F.min("created_at").alias("created_at"),
                     F.min("collected_at").alias("first_fetch"))
                .select(F.to_date(F.substring("created_at", 1, 10)).alias("day"),
                        F.unix_micros("first_fetch").alias("_f"),
                        created_us.alias("_c")))
    deadline = ((F.unix_date("day") + 1).cast("long") * 86_400_000_000
                + grace_hours * 3_600_000_000)
    return per_post.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("_f") > deadline, 1)).alias("late"),
        (F.max(F.col("_f") - F.col("_c")) / 3_600_000_000.0).alias("max_delay_hours"))


def batch_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One account record per id, chosen by a fixed, order-independent rule."""
    return latest_profiles(archive.users(spark, folder)).select(
        "id", "name", "location", "description", "verified", "verified_type",
        "collected_at")


def tweet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows a load would reject, with the first reason that applies.

    The rejected rows go to a quarantine table (returned as read back); the
    others are loaded as facts.
    """
    work = new_work_dir(spark, "quarantine")
    rejected = load_passing(Warehouse(spark, f"{work}/warehouse"), archive.tweets(spark, folder),
                            f"{work}/rejected")
    return rejected.select("id", "collected_at", "reason")
