"""Streaming jobs: the daily increment and live counts, run to completion.

Each job streams the raw Parquet table as a file source, with a checkpoint
under the session's shared root, and processes everything available
(``availableNow``). It then runs the same query again on the same checkpoint
to show a restart adds nothing, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.session import new_work_dir
from keyday.sources import archive
from keyday.streaming import incremental

STREAM_KEYWORD_DAY_COUNTS_SQL = r"""
WITH req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests)
)
SELECT kw.keyword || '_' || substr(t.created_at, 1, 10) AS keyword_date,
       count(DISTINCT t.id) AS cnt
FROM tweet_archive t
JOIN kw ON len(kw.ktoks) > 0
       AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
JOIN req r ON r.keyword = kw.keyword AND r.day = CAST(substr(t.created_at, 1, 10) AS DATE)
WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
GROUP BY 1
"""

DAILY_INCREMENTAL_SQL = STREAM_KEYWORD_DAY_COUNTS_SQL.replace(
    "count(DISTINCT t.id) AS cnt", "count(DISTINCT t.id) AS tweets")

STREAM_PAGE_FLATTEN_SQL = """
WITH e AS (
  SELECT keyword, day, run_id, page_no, fetched_at, unnest(data) AS t
  FROM collector_pages WHERE data IS NOT NULL
)
SELECT keyword, day, CAST(t.id AS BIGINT) AS tweet_id,
       t.public_metrics.impression_count AS impression_cnt,
       t.public_metrics.like_count AS like_cnt
FROM e
QUALIFY row_number() OVER (PARTITION BY keyword, day, t.id
                           ORDER BY fetched_at, run_id, page_no) = 1
"""


def _source(folder: str, name: str) -> str:
    # A one-character class turns the table file into a glob, which the
    # file stream source accepts.
    path = archive.table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archive into facts and index; report distinct posts per key."""
    rows = archive.tweets(spark, folder)
    work = new_work_dir(spark, "daily-incremental")
    for _ in range(2):
        wh = incremental.daily_incremental(
            spark, _source(folder, "tweet_archive"), rows.schema,
            archive.requests(spark, folder), f"{work}/warehouse", f"{work}/checkpoint",
            users=archive.users(spark, folder), places=archive.places(spark, folder))
    return wh.read("mapping_table").groupBy("keyword_date").agg(
        F.count_distinct("tweet_id").alias("tweets"))


def stream_keyword_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live distinct-post counts per keyword-day, from a streamed archive."""
    rows = archive.tweets(spark, folder)
    work = new_work_dir(spark, "stream-counts")
    for _ in range(2):
        counts = incremental.stream_keyword_day_counts(
            spark, _source(folder, "tweet_archive"), rows.schema,
            archive.requests(spark, folder), f"{work}/counts", f"{work}/checkpoint")
    return counts


def stream_page_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Posts landed from streamed response pages, first-seen counters kept."""
    pages = archive.pages(spark, folder)
    work = new_work_dir(spark, "stream-pages")
    for _ in range(2):
        posts = incremental.stream_page_flatten(
            spark, _source(folder, "collector_pages"), pages.schema, f"{work}/page_posts",
            f"{work}/checkpoint")
    return posts
