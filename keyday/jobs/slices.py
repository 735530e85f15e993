"""Analyses of one keyword-day slice.

The slice is the posts a keyword found on one day, one row per post at its
latest fetch: the input of every per-day analysis (top posts, counts,
histograms, sentiment). It is computed from the archive with pushed-down day
and language filters, a map-side keyword match and one aggregation by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.functions.columns import id_cast, keyword_date_key, text_length
from keyday.jobs import DEFAULT_DAY, DEFAULT_KEYWORD
from keyday.operators.histogram import equal_width_histogram
from keyday.operators.search import (
    holds_keyword, match_keywords, latest_per, on_day, searchable, slice_posts,
)
from keyday.operators.sentiment import sentiment_scores as score_sentiment
from keyday.operators.sizing import broadcast_if_small
from keyday.operators.transforms import FACT_COLUMNS, canonical_places, fact_columns
from keyday.sources import archive

# Posts with more views than this would flatten the impression histogram.
VIEW_LIMIT = 2000

# Shared DuckDB fragment: the slice of (Quorvel, 2026-03-14) with fact columns.
_SLICE_SQL = r"""
WITH cand AS (
  SELECT * FROM tweet_archive
  WHERE lang = 'en' AND NOT is_retweet AND NOT is_reply
    AND created_at >= '2026-03-14' AND created_at < '2026-03-15'
    AND list_has_all(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+'),
                     regexp_extract_all(lower('Quorvel'), '[\p{L}\p{Nd}_]+'))
),
latest AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1
),
slice AS (
  SELECT CAST(id AS BIGINT) AS tweet_id, possibly_sensitive,
         strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS dt,
         geo.place_id AS place_id, CAST(author_id AS BIGINT) AS user_id,
         coalesce(length(edit_history_tweet_ids[2]) > 0, false) AS is_edited,
         text,
         public_metrics.retweet_count AS retweet_cnt,
         public_metrics.reply_count AS reply_cnt,
         public_metrics.like_count AS like_cnt,
         public_metrics.quote_count AS quote_cnt,
         public_metrics.impression_count AS impression_cnt
  FROM latest
)
"""

KEYWORD_DAY_TWEETS_SQL = _SLICE_SQL + "SELECT * FROM slice"

TOP_IMPRESSIONS_SQL = _SLICE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY impression_cnt DESC NULLS LAST, tweet_id) AS INTEGER) AS rank,
       tweet_id, impression_cnt, text
FROM slice ORDER BY impression_cnt DESC NULLS LAST, tweet_id LIMIT 10
"""

SLICE_PREVIEW_SQL = _SLICE_SQL + """
SELECT tweet_id, dt, user_id, text FROM slice ORDER BY tweet_id LIMIT 5
"""

SENSITIVE_COUNTS_SQL = _SLICE_SQL + """
SELECT possibly_sensitive, count(*) AS cnt FROM slice
WHERE possibly_sensitive IS NOT NULL GROUP BY possibly_sensitive
"""

IMPRESSION_FILTER_SQL = _SLICE_SQL + """
SELECT tweet_id, impression_cnt FROM slice WHERE impression_cnt < 2000
"""

KEYWORD_DAY_IDS_SQL = _SLICE_SQL + "SELECT DISTINCT tweet_id FROM slice"

MAPPING_LOOKUP_SQL = _SLICE_SQL + """
SELECT tweet_id, 'Quorvel_2026-03-14' AS keyword_date FROM slice
"""

TOP_AUTHORS_SQL = _SLICE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
       user_id, count(*) AS tweets
FROM slice WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY tweets DESC, user_id LIMIT 10
"""

SLICE_COUNTRY_COUNTS_SQL = _SLICE_SQL + """
, place AS (
  SELECT id, country FROM place_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY full_name NULLS FIRST,
                             country NULLS FIRST, place_type NULLS FIRST) = 1
)
SELECT p.country, count(*) AS cnt FROM slice s JOIN place p ON s.place_id = p.id
GROUP BY p.country
"""

# Stored posts: every requested keyword on any day, one row per id.
_STORED_ON_DAY_SQL = r"""
WITH kw AS (
  SELECT DISTINCT regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM keyword_requests
),
stored AS (
  SELECT DISTINCT t.id, t.text FROM tweet_archive t JOIN kw
    ON len(kw.ktoks) > 0
   AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
    AND t.created_at >= '2026-03-14' AND t.created_at < '2026-03-15'
)
"""

KEYWORD_DAY_LIKE_SQL = _STORED_ON_DAY_SQL + """
SELECT DISTINCT CAST(id AS BIGINT) AS tweet_id FROM stored WHERE contains(text, 'Quorvel')
"""

INDEX_VS_LIKE_DIFF_SQL = _STORED_ON_DAY_SQL + r"""
, flags AS (
  SELECT DISTINCT CAST(id AS BIGINT) AS tweet_id,
         list_has_all(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+'),
                      regexp_extract_all(lower('Quorvel'), '[\p{L}\p{Nd}_]+')) AS by_index,
         contains(text, 'Quorvel') AS by_like
  FROM stored
)
SELECT tweet_id, CASE WHEN by_index THEN 'index' ELSE 'like' END AS found_by
FROM flags WHERE by_index <> by_like
"""


def _slice(spark: SparkSession, folder: str, keyword: str, day) -> DataFrame:
    return slice_posts(archive.tweets(spark, folder), keyword, day)


def keyword_day_tweets(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                       day=DEFAULT_DAY) -> DataFrame:
    """The slice's twelve fact columns, one row per post."""
    return fact_columns(_slice(spark, folder, keyword, day))


def top_impressions(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                    day=DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The k most viewed slice posts (NULL views last, then smallest id)."""
    return most_viewed(keyword_day_tweets(spark, folder, keyword, day), k)


def most_viewed(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed of any facts, from the archive or the warehouse."""
    order = [F.col("impression_cnt").desc_nulls_last(), F.col("tweet_id").asc()]
    top = posts.select("tweet_id", "impression_cnt", "text").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "tweet_id", "impression_cnt", "text")


def slice_preview(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                  day=DEFAULT_DAY, n: int = 5) -> DataFrame:
    """The n slice posts with the smallest ids, for a first look."""
    return (keyword_day_tweets(spark, folder, keyword, day)
            .select("tweet_id", "dt", "user_id", "text").orderBy("tweet_id").limit(n))


def sensitive_counts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                     day=DEFAULT_DAY) -> DataFrame:
    """Slice posts per non-NULL possibly-sensitive value."""
    return (keyword_day_tweets(spark, folder, keyword, day)
            .where(F.col("possibly_sensitive").isNotNull())
            .groupBy("possibly_sensitive").agg(F.count("*").alias("cnt")))


def impression_filter(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                      day=DEFAULT_DAY, limit: int = VIEW_LIMIT) -> DataFrame:
    """Slice impression counts strictly below ``limit`` (NULLs dropped)."""
    return (keyword_day_tweets(spark, folder, keyword, day)
            .where(F.col("impression_cnt") < limit).select("tweet_id", "impression_cnt"))


def impression_histogram(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                         day=DEFAULT_DAY, bins: int = 50, limit: int = VIEW_LIMIT) -> DataFrame:
    return equal_width_histogram(
        impression_filter(spark, folder, keyword, day, limit), "impression_cnt", bins)


def length_histogram(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                     day=DEFAULT_DAY, bins: int = 50) -> DataFrame:
    lengths = keyword_day_tweets(spark, folder, keyword, day).select(
        text_length("text").alias("len"))
    return equal_width_histogram(lengths, "len", bins)


def top_authors(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                day=DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The k authors with the most slice posts (ties: smallest user id)."""
    counts = (keyword_day_tweets(spark, folder, keyword, day)
              .where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count("*").alias("tweets")))
    order = [F.col("tweets").desc(), F.col("user_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "user_id", "tweets")


def slice_country_counts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                         day=DEFAULT_DAY) -> DataFrame:
    """Slice posts per country of their (known) place."""
    places = broadcast_if_small(
        canonical_places(archive.places(spark, folder)).select(
            F.col("id").alias("place_id"), "country"))
    return (keyword_day_tweets(spark, folder, keyword, day).join(places, "place_id")
            .groupBy("country").agg(F.count("*").alias("cnt")))


def keyword_day_ids(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                    day=DEFAULT_DAY) -> DataFrame:
    """Distinct post ids indexed under one keyword-day."""
    return keyword_day_tweets(spark, folder, keyword, day).select("tweet_id").distinct()


def mapping_lookup(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                   day=DEFAULT_DAY) -> DataFrame:
    """The index rows of one keyword-day key."""
    key = keyword_date_key(F.lit(keyword), F.to_date(F.lit(str(day))))
    return keyword_day_ids(spark, folder, keyword, day).select("tweet_id",
                                                               key.alias("keyword_date"))


def _stored_on_day(spark: SparkSession, folder: str, day) -> DataFrame:
    posts = on_day(searchable(archive.tweets(spark, folder)), day)
    matched = match_keywords(posts, archive.requests(spark, folder)).drop("keyword")
    return latest_per(matched.select("id", "text", "collected_at"), ["id"])


def keyword_day_like(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                     day=DEFAULT_DAY) -> DataFrame:
    """Stored posts of ``day`` whose text contains ``keyword`` (case-sensitive)."""
    return (_stored_on_day(spark, folder, day)
            .where(F.col("text").contains(keyword))
            .select(id_cast("id").alias("tweet_id")))


def index_vs_like_diff(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                       day=DEFAULT_DAY) -> DataFrame:
    """Posts that exactly one of the keyword index and the substring test finds."""
    flagged = _stored_on_day(spark, folder, day).select(
        id_cast("id").alias("tweet_id"), holds_keyword("text", keyword).alias("by_index"),
        F.col("text").contains(keyword).alias("by_like"))
    return (flagged.where(F.col("by_index") != F.col("by_like"))
            .select("tweet_id", F.when(F.col("by_index"), "index")
                    .otherwise("like").alias("found_by")))


def sentiment_scores(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                     day=DEFAULT_DAY) -> DataFrame:
    """pos_score and neg_score of every slice post."""
    posts = _slice(spark, folder, keyword, day).select("id", "text")
    scores = score_sentiment(posts, archive.lexicon(spark, folder), key="id")
    return scores.select(id_cast("id").alias("tweet_id"), "pos_score", "neg_score")


def positive_histogram(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                       day=DEFAULT_DAY, bins: int = 50) -> DataFrame:
    return equal_width_histogram(sentiment_scores(spark, folder, keyword, day),
                                 "pos_score", bins)


def negative_histogram(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                       day=DEFAULT_DAY, bins: int = 50) -> DataFrame:
    return equal_width_histogram(sentiment_scores(spark, folder, keyword, day),
                                 "neg_score", bins)


