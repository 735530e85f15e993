"""Per-request reports: every requested keyword-day at once.

One job serves all requests: posts are matched against the whole keyword list
in one map-side pass, joined to the (keyword, day) requests with a size-checked
broadcast, deduplicated per (keyword, day, id) and aggregated per key. The
per-key aggregates are partial (map-side) first, so a keyword-day holding a
large share of all posts does not pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.functions.columns import (
    id_cast, keyword_date_key, place_id_extract, strict_long, text_tokens,
)
from keyday.operators import search
from keyday.operators.sentiment import sentiment_scores
from keyday.operators.sizing import broadcast_if_small
from keyday.operators.transforms import canonical_places, latest_profiles
from keyday.session import new_work_dir
from keyday.sources import archive

# Shared DuckDB fragment: every distinct request's posts, latest fetch per id.
REQUEST_POSTS_SQL = r"""
WITH req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests)
),
cand AS (
  SELECT t.*, kw.keyword, CAST(substr(t.created_at, 1, 10) AS DATE) AS day
  FROM tweet_archive t JOIN kw
    ON len(kw.ktoks) > 0
   AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
),
rp AS (SELECT c.* FROM cand c JOIN req r ON c.keyword = r.keyword AND c.day = r.day),
batch AS (
  SELECT *, keyword || '_' || strftime(day, '%Y-%m-%d') AS keyword_date FROM rp
  QUALIFY row_number() OVER (PARTITION BY keyword, day, id ORDER BY collected_at DESC) = 1
)
"""

KEYWORD_DAY_COUNTS_SQL = REQUEST_POSTS_SQL + """
SELECT keyword_date, count(*) AS cnt FROM batch GROUP BY keyword_date
"""

KEYWORD_DAY_SUMMARY_SQL = REQUEST_POSTS_SQL + """
SELECT keyword_date, count(*) AS tweets, count(DISTINCT author_id) AS authors,
       count(*) FILTER (WHERE possibly_sensitive) AS sensitive,
       count(*) FILTER (WHERE coalesce(length(edit_history_tweet_ids[2]) > 0, false)) AS edited,
       count(*) FILTER (WHERE geo.place_id IS NOT NULL) AS placed,
       coalesce(sum(public_metrics.impression_count), 0)::BIGINT AS impressions
FROM batch GROUP BY keyword_date
"""

ENGAGEMENT_TOTALS_SQL = REQUEST_POSTS_SQL + """
SELECT keyword_date,
       coalesce(sum(public_metrics.retweet_count), 0)::BIGINT AS retweets,
       coalesce(sum(public_metrics.reply_count), 0)::BIGINT AS replies,
       coalesce(sum(public_metrics.like_count), 0)::BIGINT AS likes,
       coalesce(sum(public_metrics.quote_count), 0)::BIGINT AS quotes,
       coalesce(sum(public_metrics.impression_count), 0)::BIGINT AS impressions
FROM batch GROUP BY keyword_date
"""

VERIFIED_SHARE_SQL = REQUEST_POSTS_SQL + """
, prof AS (
  SELECT id, verified FROM user_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, name NULLS FIRST,
          location NULLS FIRST, description NULLS FIRST, verified NULLS FIRST,
          verified_type NULLS FIRST) = 1
)
SELECT b.keyword_date, count(*) AS tweets, count(p.id) AS with_profile,
       count(*) FILTER (WHERE p.id IS NOT NULL AND p.verified IS DISTINCT FROM false)
         AS verified_tweets
FROM batch b LEFT JOIN prof p ON b.author_id = p.id GROUP BY b.keyword_date
"""

RESULT_CAP_SQL = REQUEST_POSTS_SQL + """
SELECT keyword, day, tweet_id, rank FROM (
  SELECT keyword, day, CAST(id AS BIGINT) AS tweet_id,
         CAST(row_number() OVER (PARTITION BY keyword, day
              ORDER BY created_at DESC, CAST(id AS BIGINT) DESC) AS INTEGER) AS rank
  FROM batch) WHERE rank <= 10
"""

EXPAND_AUTHORS_SQL = REQUEST_POSTS_SQL + """
, prof AS (
  SELECT id, name FROM user_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, name NULLS FIRST,
          location NULLS FIRST, description NULLS FIRST, verified NULLS FIRST,
          verified_type NULLS FIRST) = 1
)
SELECT DISTINCT b.keyword, b.day, CAST(b.author_id AS BIGINT) AS user_id, p.name
FROM batch b JOIN prof p ON b.author_id = p.id
"""

EXPAND_PLACES_SQL = REQUEST_POSTS_SQL + """
, pl AS (SELECT id, min(country) AS country FROM place_archive GROUP BY id)
SELECT DISTINCT b.keyword, b.day, pl.id AS place_id, pl.country
FROM batch b JOIN pl ON b.geo.place_id = pl.id
"""

SHARED_TWEETS_SQL = REQUEST_POSTS_SQL + """
SELECT CAST(id AS BIGINT) AS tweet_id, day, CAST(count(DISTINCT keyword) AS INTEGER) AS n_keywords,
       list_sort(list_distinct(list(keyword))) AS keywords
FROM batch GROUP BY id, day HAVING count(DISTINCT keyword) >= 2
"""

# Keyword matches regardless of day.
_MATCH_SQL = r"""
WITH kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests)
),
m AS (
  SELECT t.*, kw.keyword FROM tweet_archive t JOIN kw
    ON len(kw.ktoks) > 0
   AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
)
"""

KEYWORD_SEARCH_SQL = _MATCH_SQL + """
SELECT DISTINCT keyword, CAST(id AS BIGINT) AS tweet_id FROM m
"""

KEYWORD_TAG_SQL = _MATCH_SQL + "SELECT id, collected_at, keyword FROM m"

BUILD_REQUESTS_SQL = """
SELECT DISTINCT k.keyword, CAST(DATE '2026-03-15' - INTERVAL (d) DAY AS DATE) AS day, k.position
FROM (SELECT DISTINCT keyword, position FROM keyword_requests) k, range(1, 7) r(d)
"""


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return archive.requests(spark, folder)


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return search.request_batches(archive.tweets(spark, folder), _requests(spark, folder))


def keyword_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (keyword, post) pairs for every requested keyword, any day."""
    matched = search.keyword_tag(archive.tweets(spark, folder),
                                 _requests(spark, folder).select("keyword"))
    return matched.select("keyword", id_cast("id").alias("tweet_id")).distinct()


def keyword_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching archive row with the keyword that found it."""
    return search.keyword_tag(archive.tweets(spark, folder),
                              _requests(spark, folder).select("keyword")).select(
        "id", "collected_at", "keyword")


def keyword_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Index rows (distinct posts) per keyword-day key."""
    return _batches(spark, folder).groupBy("keyword_date").agg(F.count("*").alias("cnt"))


def keyword_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per keyword-day."""
    b = _batches(spark, folder)
    edited = F.coalesce(F.length(F.get("edit_history_tweet_ids", 1)) > 0, F.lit(False))
    return b.groupBy("keyword_date").agg(
        F.count("*").alias("tweets"),
        F.count_distinct("author_id").alias("authors"),
        F.count(F.when(F.col("possibly_sensitive"), 1)).alias("sensitive"),
        F.count(F.when(edited, 1)).alias("edited"),
        F.count(place_id_extract("geo")).alias("placed"),
        F.coalesce(F.sum(F.col("public_metrics.impression_count").cast("long")),
                   F.lit(0)).cast("long").alias("impressions"))


def engagement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit sums of the five counters per keyword-day."""
    b = _batches(spark, folder)
    names = [("retweet_count", "retweets"), ("reply_count", "replies"),
             ("like_count", "likes"), ("quote_count", "quotes"),
             ("impression_count", "impressions")]
    return b.groupBy("keyword_date").agg(*[
        F.coalesce(F.sum(F.col(f"public_metrics.{src}").cast("long")), F.lit(0))
        .cast("long").alias(dst) for src, dst in names])


def approx_distinct_authors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per keyword-day.

    rsd 0.01 keeps the estimate well within 5% of the true count. Repeated
    fetches cannot raise a sketch, so matched rows feed it directly, without
    a per-post deduplication; sketches merge map-side and only they shuffle.
    """
    found = search.request_posts(archive.tweets(spark, folder), _requests(spark, folder))
    return (found.groupBy(keyword_date_key("keyword", "day").alias("keyword_date"))
            .agg(F.approx_count_distinct("author_id", rsd).alias("authors_est")))


def approx_impression_percentiles(spark: SparkSession, folder: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of impressions per keyword-day from a quantile sketch
    (rank error at most 1/accuracy of the count)."""
    b = _batches(spark, folder).where(F.col("public_metrics.impression_count").isNotNull())
    q = F.percentile_approx(F.col("public_metrics.impression_count"),
                            [0.5, 0.9, 0.99], accuracy)
    return (b.groupBy("keyword_date")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("keyword_date", "n",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def verified_share(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per keyword-day, with an author profile, and with a verified author."""
    profiles = broadcast_if_small(latest_profiles(archive.users(spark, folder)).select(
        F.col("id").alias("author_id"), F.lit(True).alias("_has"),
        F.coalesce(F.col("verified"), F.lit(True)).alias("_ver")))
    b = _batches(spark, folder).select("keyword_date", "author_id")
    joined = b.join(profiles, "author_id", "left")
    return joined.groupBy("keyword_date").agg(
        F.count("*").alias("tweets"),
        F.count("_has").alias("with_profile"),
        F.count(F.when(F.col("_ver"), 1)).alias("verified_tweets"))


def keyword_day_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean positive and negative sentiment per keyword-day."""
    b = _batches(spark, folder).select("keyword", "day", "id", "text")
    scores = sentiment_scores(b, archive.lexicon(spark, folder), key=["keyword", "day", "id"])
    return (scores.withColumn("keyword_date", keyword_date_key("keyword", "day"))
            .groupBy("keyword_date").agg(F.count("*").alias("tweets"),
                                         F.avg("pos_score").alias("avg_pos"),
                                         F.avg("neg_score").alias("avg_neg")))


def result_cap_job(spark: SparkSession, folder: str, cap: int = 10) -> DataFrame:
    """The ``cap`` newest posts of each requested keyword-day, ranked.

    The posts found are written first, as their creation times are read twice.
    """
    batch = ["keyword", "day"]
    path = new_work_dir(spark, "found")
    (search.request_posts(archive.tweets(spark, folder), _requests(spark, folder))
     .select(*batch, "id", "created_at", "collected_at").write.parquet(path))
    caps = _requests(spark, folder).select(*batch).distinct().withColumn("_cap", F.lit(cap))
    near = search.near_cap(spark.read.parquet(path), caps, batch)
    capped = search.result_cap(search.latest_per(near, [*batch, "id"]), cap, batch)
    return capped.select("keyword", "day", id_cast("id").alias("tweet_id"),
                         F.col("rank").cast("int").alias("rank"))


def expand_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Account records of each request's authors (latest profile each)."""
    authors = (_batches(spark, folder).where(F.col("author_id").isNotNull())
               .select("keyword", "day", "author_id").distinct())
    profiles = latest_profiles(archive.users(spark, folder)).select(
        F.col("id").alias("author_id"), "name")
    return authors.join(profiles, "author_id").select(
        "keyword", "day", strict_long("author_id", "author id").alias("user_id"), "name")


def expand_places(spark: SparkSession, folder: str) -> DataFrame:
    """Place records each request's posts refer to (smallest non-NULL country)."""
    ids = (_batches(spark, folder).select("keyword", "day",
                                          place_id_extract("geo").alias("place_id"))
           .where(F.col("place_id").isNotNull()).distinct())
    places = broadcast_if_small(
        archive.places(spark, folder).groupBy(F.col("id").alias("place_id"))
        .agg(F.min("country").alias("country")))
    return ids.join(places, "place_id").select("keyword", "day", "place_id", "country")


def shared_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Posts found by two or more keywords requested for their day."""
    pairs = _batches(spark, folder).select("id", "day", "keyword")
    return (pairs.groupBy("id", "day")
            .agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
            .where(F.size("keywords") >= 2)
            .select(id_cast("id").alias("tweet_id"), "day",
                    F.size("keywords").alias("n_keywords"), "keywords"))


def build_requests(spark: SparkSession, folder: str, as_of: str = "2026-03-15",
                   days: int = 6) -> DataFrame:
    """Every listed keyword on each of the ``days`` days before ``as_of``."""
    end = F.lit(dt.date.fromisoformat(as_of))
    span = F.sequence(F.date_sub(end, days), F.date_sub(end, 1))
    keywords = _requests(spark, folder).select("keyword", "position").distinct()
    return keywords.select("keyword", F.explode(span).alias("day"), "position")


KEYWORD_HOURLY_VOLUME_SQL = REQUEST_POSTS_SQL + """
SELECT keyword_date, CAST(substr(created_at, 12, 2) AS INTEGER) AS hour, count(*) AS tweets
FROM batch GROUP BY 1, 2
"""


def keyword_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per keyword-day and UTC hour of creation, to see when a keyword
    peaks within its day. Hours without posts are left out."""
    hour = F.substring("created_at", 12, 2).cast("int").alias("hour")
    return _batches(spark, folder).groupBy("keyword_date", hour).agg(
        F.count(F.lit(1)).alias("tweets"))


FETCH_GROWTH_SQL = REQUEST_POSTS_SQL + """
, per AS (
  SELECT keyword || '_' || strftime(day, '%Y-%m-%d') AS keyword_date,
         arg_min(public_metrics, collected_at) AS f, arg_max(public_metrics, collected_at) AS l,
         min(collected_at) AS first_at, max(collected_at) AS last_at
  FROM rp GROUP BY keyword, day, id
)
SELECT keyword_date, count(*) AS posts, count(*) FILTER (WHERE last_at > first_at) AS refetched,
       coalesce(sum(l.retweet_count::BIGINT - f.retweet_count), 0)::BIGINT AS retweets_gained,
       coalesce(sum(l.like_count::BIGINT - f.like_count), 0)::BIGINT AS likes_gained,
       coalesce(sum(l.impression_count::BIGINT - f.impression_count), 0)::BIGINT
         AS impressions_gained
FROM per GROUP BY keyword_date
"""


def fetch_growth(spark: SparkSession, folder: str) -> DataFrame:
    """How much each keyword-day's posts grew between their first and latest
    fetch: posts, posts fetched more than once, and the retweets, likes and
    impressions gained (impressions only where both fetches report them).

    Shows how far the counters a first load stores (first write wins) lag
    behind later fetches. Every fetch is kept until the per-post aggregate,
    which is partial, so a much-fetched post collapses map-side.
    """
    found = search.request_posts(archive.tweets(spark, folder), _requests(spark, folder))
    m = F.col("public_metrics")
    per_post = found.groupBy("keyword", "day", "id").agg(
        F.min_by(m, "collected_at").alias("f"), F.max_by(m, "collected_at").alias("l"),
        F.min("collected_at").alias("first_at"), F.max("collected_at").alias("last_at"))

    def gained(field):
        delta = F.col(f"l.{field}").cast("long") - F.col(f"f.{field}").cast("long")
        return F.coalesce(F.sum(delta), F.lit(0)).cast("long")

    return (per_post.groupBy(keyword_date_key("keyword", "day").alias("keyword_date"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("last_at") > F.col("first_at"), 1)).alias("refetched"),
                 gained("retweet_count").alias("retweets_gained"),
                 gained("like_count").alias("likes_gained"),
                 gained("impression_count").alias("impressions_gained")))


AUTHOR_REACH_SQL = REQUEST_POSTS_SQL + """
, per AS (
  SELECT keyword_date, CAST(author_id AS BIGINT) AS user_id, count(*) AS tweets,
         coalesce(sum(public_metrics.impression_count), 0)::BIGINT AS impressions
  FROM batch WHERE author_id IS NOT NULL GROUP BY 1, 2
)
SELECT keyword_date,
       CAST(row_number() OVER (PARTITION BY keyword_date
                               ORDER BY tweets DESC, impressions DESC, user_id) AS INTEGER) AS rank,
       user_id, tweets, impressions
FROM per QUALIFY rank <= 10
"""


def author_reach(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per keyword-day, the ``k`` accounts that carry it: most posts, then most
    summed impressions, then smallest id; ranked from 1.

    Posts per (key, author) are aggregated partially, so the busiest account
    is pre-summed in each task; the ranking window then sees one row per
    author and keeps only the top ``k`` per task before its shuffle.
    """
    per_author = (_batches(spark, folder).where(F.col("author_id").isNotNull())
                  .groupBy("keyword_date", strict_long("author_id", "author id").alias("user_id"))
                  .agg(F.count(F.lit(1)).alias("tweets"),
                       F.coalesce(F.sum("public_metrics.impression_count"), F.lit(0))
                       .cast("long").alias("impressions")))
    w = Window.partitionBy("keyword_date").orderBy(
        F.col("tweets").desc(), F.col("impressions").desc(), F.col("user_id").asc())
    return (per_author.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("keyword_date", "rank", "user_id", "tweets", "impressions"))


KEYWORD_COOCCURRENCE_SQL = REQUEST_POSTS_SQL + """
SELECT a.day, a.keyword AS keyword_a, b.keyword AS keyword_b, count(DISTINCT a.id) AS tweets
FROM rp a JOIN rp b ON a.id = b.id AND a.collected_at = b.collected_at AND a.day = b.day
                   AND a.keyword < b.keyword
GROUP BY 1, 2, 3
"""


def keyword_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many posts each pair of requested keywords shares, to see
    which tracked terms travel together.

    Pairs are formed within a post, from the few keywords that found it.
    """
    found = search.request_posts(archive.tweets(spark, folder), _requests(spark, folder))
    held = (found.groupBy("day", "id", "collected_at")
            .agg(F.array_sort(F.collect_set("keyword")).alias("held")).where(F.size("held") > 1))
    first = held.select("day", "id", "held", F.posexplode("held").alias("at", "keyword_a"))
    pairs = first.select("day", "id", "keyword_a", F.explode(
        F.slice("held", F.col("at") + 2, F.size("held"))).alias("keyword_b"))
    return (pairs.distinct().groupBy("day", "keyword_a", "keyword_b")
            .agg(F.count(F.lit(1)).alias("tweets")))


VOLUME_TREND_SQL = REQUEST_POSTS_SQL + """
, n AS (
  SELECT req.keyword, req.day, count(batch.id) AS tweets
  FROM req LEFT JOIN batch ON batch.keyword = req.keyword AND batch.day = req.day GROUP BY 1, 2
)
SELECT a.keyword, a.day, a.tweets, avg(b.tweets) AS baseline,
       a.tweets / nullif(avg(b.tweets), 0) AS change
FROM n a LEFT JOIN n b ON b.keyword = a.keyword AND b.day >= a.day - 7 AND b.day < a.day
GROUP BY a.keyword, a.day, a.tweets
"""


def volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested keyword-day's posts against the mean of the keyword's
    requested days in the week before, to see when interest rises or falls."""
    keys = _requests(spark, folder).select("keyword", "day").distinct()
    counts = _batches(spark, folder).groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("tweets"))
    week = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    return (keys.join(counts, ["keyword", "day"], "left")
            .select("keyword", "day", F.coalesce("tweets", F.lit(0)).alias("tweets"))
            .withColumn("baseline", F.avg("tweets").over(week))
            .withColumn("change", F.col("tweets") / F.nullif("baseline", F.lit(0.0))))


DISTINCTIVE_TERMS_SQL = REQUEST_POSTS_SQL + r"""
, held AS (
  SELECT keyword, day, term, count(*) AS a FROM (
    SELECT keyword, day, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+'))) AS term
    FROM batch) GROUP BY ALL
),
size AS (SELECT keyword, day, count(*) AS n, sum(count(*)) OVER (PARTITION BY keyword) AS posts
         FROM batch GROUP BY keyword, day),
cell AS (
  SELECT h.keyword, h.day, h.term, h.a, n, posts, sum(a) OVER (PARTITION BY h.keyword, h.term) AS t
  FROM held h JOIN size s ON h.keyword = s.keyword AND h.day = s.day
),
scored AS (
  SELECT *, 2 * (a * ln(a * posts / (n * t))
    + CASE WHEN n > a THEN (n - a) * ln((n - a) * posts / (n * (posts - t))) ELSE 0 END
    + CASE WHEN t > a THEN (t - a) * ln((t - a) * posts / ((posts - n) * t)) ELSE 0 END
    + CASE WHEN posts - n > t - a
           THEN (posts - n - t + a) * ln((posts - n - t + a) * posts / ((posts - n) * (posts - t)))
           ELSE 0 END) AS score
  FROM cell WHERE a * (posts - n) > (t - a) * n
)
SELECT keyword || '_' || strftime(day, '%Y-%m-%d') AS keyword_date,
       CAST(row_number() OVER (PARTITION BY keyword, day ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, a AS tweets, score
FROM scored QUALIFY rank <= 10
"""


def _surprise(observed, row, column, total):
    """One cell's part of the log-likelihood ratio; 0 for an empty cell."""
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)


def distinctive_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words that most set a keyword-day apart from the keyword's other days.

    Words are scored by the log-likelihood ratio of Dunning (1993). They are
    counted in one pass; the empty word, which every post gets, counts the posts.
    """
    path = new_work_dir(spark, "term-counts")
    (_batches(spark, folder)
     .select("keyword", "day", F.explode(F.array_append(text_tokens("text"), "")).alias("term"))
     .groupBy("keyword", "day", "term").agg(F.count(F.lit(1)).alias("tweets")).write.parquet(path))
    counts = spark.read.parquet(path)
    sizes = counts.where("term = ''").select(
        "keyword", "day", F.col("tweets").alias("of_day"),
        F.sum("tweets").over(Window.partitionBy("keyword")).alias("posts"))
    days = (counts.where("term != ''")
            .withColumn("holding", F.sum("tweets").over(Window.partitionBy("keyword", "term")))
            .join(broadcast_if_small(sizes), ["keyword", "day"]))
    a, n, t, posts = (F.col(c).cast("double") for c in ("tweets", "of_day", "holding", "posts"))
    score = 2 * (_surprise(a, n, t, posts) + _surprise(n - a, n, posts - t, posts)
                 + _surprise(t - a, posts - n, t, posts)
                 + _surprise(posts - n - t + a, posts - n, posts - t, posts))
    best = Window.partitionBy("keyword", "day").orderBy(F.desc("score"), F.asc("term"))
    return (days.where(a * (posts - n) > (t - a) * n).withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(keyword_date_key("keyword", "day").alias("keyword_date"), "rank", "term", "tweets", "score"))


# A link ends with the last letter, digit or slash before white space; group 1 or 2 holds that character.
LINK = r"(?i:https?):/(?:/[^\s\p{Z}\x{1C}-\x{1F}\x{85}]*([\p{L}\p{Nd}/])|(/))"
# A hashtag or mention (group 1) does not follow a letter, digit or underscore.
SIGNED_WORD = r"(?:^|[^\p{L}\p{Nd}_])([#@][\p{L}\p{Nd}_]+)"

SHARED_ENTITIES_SQL = REQUEST_POSTS_SQL + rf"""
, held AS (
  SELECT DISTINCT keyword_date, id, 'link' AS kind, unnest(regexp_extract_all(text, '{LINK}')) AS entity FROM batch
  UNION ALL
  SELECT DISTINCT keyword_date, id, CASE entity[1] WHEN '#' THEN 'hashtag' ELSE 'mention' END, entity FROM (
    SELECT keyword_date, id, lower(unnest(regexp_extract_all(
             regexp_replace(text, '{LINK}', ' \1\2', 'g'), '{SIGNED_WORD}', 1))) AS entity FROM batch)
),
counted AS (SELECT keyword_date, kind, entity, count(*) AS tweets FROM held GROUP BY ALL)
SELECT keyword_date, kind,
       CAST(row_number() OVER (PARTITION BY keyword_date, kind ORDER BY tweets DESC, entity) AS INTEGER) AS rank,
       entity, tweets
FROM counted QUALIFY rank <= 10
"""


def shared_entities_in(text: Column) -> Column:
    """The different links, hashtags and mentions of a text, as an array of (kind, entity).

    Hashtags and mentions are shown with their sign and in lower case; none is
    looked for inside a link. A null text holds nothing.
    """
    text = F.coalesce(text, F.lit(""))
    links = F.transform(F.regexp_extract_all(text, F.lit(LINK), 0),
                        lambda e: F.struct(F.lit("link").alias("kind"), e.alias("entity")))
    # The link's last character stays, as a sign right after a letter starts nothing.
    signed = F.regexp_extract_all(F.regexp_replace(text, LINK, " $1$2"), F.lit(SIGNED_WORD), 1)
    words = F.transform(signed, lambda e: F.struct(
        F.when(e.startswith("#"), "hashtag").otherwise("mention").alias("kind"), F.lower(e).alias("entity")))
    return F.array_distinct(F.concat(links, words))


def shared_entities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per keyword-day, the hashtags, mentions and links that most posts carry: what spreads along with a keyword."""
    held = _batches(spark, folder).select("keyword_date", F.inline(shared_entities_in(F.col("text"))))
    counted = held.groupBy("keyword_date", "kind", "entity").agg(F.count(F.lit(1)).alias("tweets"))
    order = Window.partitionBy("keyword_date", "kind").orderBy(F.desc("tweets"), "entity")
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("keyword_date", "kind", "rank", "entity", "tweets"))
