"""Reports over all stored posts: the fact table as a whole.

Stored posts are the posts any requested keyword found, on any day, one per id
at its latest fetch. Place and account records join as dimensions: places are
a small fixed table and are broadcast after a size check; account profiles are
broadcast when small, otherwise joined by shuffle with adaptive skew splitting
(one account can write a large share of all posts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.functions.columns import id_cast, place_id_extract, strict_long
from keyday.operators import search
from keyday.operators.sizing import broadcast_if_small
from keyday.operators.transforms import canonical_places, latest_profiles, users_transform
from keyday.plans.warehouse import KEYS, Warehouse
from keyday.session import new_work_dir
from keyday.sources import archive

# Shared DuckDB fragment: stored posts and canonical places.
_STORED_SQL = r"""
WITH kw AS (
  SELECT DISTINCT regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM keyword_requests
),
m AS (
  SELECT t.* FROM tweet_archive t JOIN kw
    ON len(kw.ktoks) > 0
   AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
),
stored AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1
),
place AS (
  SELECT * FROM place_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY full_name NULLS FIRST,
          country NULLS FIRST, place_type NULLS FIRST, contained_within NULLS FIRST) = 1
)
"""

COUNTRY_COUNTS_SQL = _STORED_SQL + """
SELECT p.country, count(*) AS cnt FROM stored s JOIN place p ON s.geo.place_id = p.id
GROUP BY p.country
"""

TOP_COUNTRIES_SQL = _STORED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, p.country NULLS LAST) AS INTEGER) AS rank,
       p.country, count(*) AS cnt
FROM stored s JOIN place p ON s.geo.place_id = p.id
GROUP BY p.country ORDER BY cnt DESC, p.country NULLS LAST LIMIT 10
"""

TWEETS_WITH_PLACE_SQL = _STORED_SQL + """
SELECT CAST(s.id AS BIGINT) AS tweet_id, p.id AS place_id, p.country, p.place_type
FROM stored s JOIN place p ON s.geo.place_id = p.id
"""

TWEETS_WITH_AUTHOR_SQL = _STORED_SQL + """
, prof AS (
  SELECT id, name FROM user_archive
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, name NULLS FIRST,
          location NULLS FIRST, description NULLS FIRST, verified NULLS FIRST,
          verified_type NULLS FIRST) = 1
)
SELECT CAST(s.id AS BIGINT) AS tweet_id, CAST(s.author_id AS BIGINT) AS user_id,
       p.name AS username
FROM stored s LEFT JOIN prof p ON s.author_id = p.id
"""

FOREIGN_KEY_AUDIT_SQL = _STORED_SQL + """
, u AS (SELECT DISTINCT id FROM user_archive),
pl AS (SELECT DISTINCT id FROM place_archive),
f AS (
  SELECT s.author_id, s.geo.place_id AS place_id, u.id AS uid, pl.id AS pid
  FROM stored s LEFT JOIN u ON s.author_id = u.id LEFT JOIN pl ON s.geo.place_id = pl.id
)
SELECT 'user_null' AS check_name, count(*) FILTER (WHERE author_id IS NULL) AS n_rows FROM f
UNION ALL SELECT 'user_unknown', count(*) FILTER (WHERE author_id IS NOT NULL AND uid IS NULL) FROM f
UNION ALL SELECT 'place_null', count(*) FILTER (WHERE place_id IS NULL) FROM f
UNION ALL SELECT 'place_unknown', count(*) FILTER (WHERE place_id IS NOT NULL AND pid IS NULL) FROM f
UNION ALL SELECT 'stored', count(*) FROM f
"""


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts: found by any requested keyword, one per id, latest fetch."""
    return search.stored_posts(archive.tweets(spark, folder),
                               archive.requests(spark, folder).select("keyword"))


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return broadcast_if_small(canonical_places(archive.places(spark, folder)).select(
        F.col("id").alias("place_id"), "country", "place_type"))


def tweets_with_place(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts with their place record; unplaced or unknown places drop out."""
    posts = stored(spark, folder).select(id_cast("id").alias("tweet_id"),
                                         place_id_extract("geo").alias("place_id"))
    return posts.join(_places(spark, folder), "place_id").select(
        "tweet_id", "place_id", "country", "place_type")


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts per country of their place (NULL country is its own group)."""
    return (tweets_with_place(spark, folder).groupBy("country")
            .agg(F.count("tweet_id").alias("cnt")))


def top_countries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k countries with the most stored posts."""
    order = [F.col("cnt").desc(), F.col("country").asc_nulls_last()]
    top = country_counts(spark, folder).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "country", "cnt")


def tweets_with_author(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored post with its author's latest profile name, if any."""
    profiles = broadcast_if_small(latest_profiles(archive.users(spark, folder)).select(
        F.col("id").alias("author_id"), F.col("name").alias("username")))
    posts = stored(spark, folder).select("id", "author_id")
    return posts.join(profiles, "author_id", "left").select(
        id_cast("id").alias("tweet_id"),
        strict_long("author_id", "author id").alias("user_id"), "username")


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts whose author or place link is NULL or dangling."""
    users = broadcast_if_small(archive.users(spark, folder).select(
        F.col("id").alias("author_id")).distinct().withColumn("_u", F.lit(True)))
    places = broadcast_if_small(archive.places(spark, folder).select(
        F.col("id").alias("place_id")).distinct().withColumn("_p", F.lit(True)))
    posts = (stored(spark, folder)
             .select("author_id", place_id_extract("geo").alias("place_id"))
             .join(users, "author_id", "left").join(places, "place_id", "left"))
    a, p = F.col("author_id"), F.col("place_id")
    counts = posts.agg(
        F.count(F.when(a.isNull(), 1)).alias("user_null"),
        F.count(F.when(a.isNotNull() & F.col("_u").isNull(), 1)).alias("user_unknown"),
        F.count(F.when(p.isNull(), 1)).alias("place_null"),
        F.count(F.when(p.isNotNull() & F.col("_p").isNull(), 1)).alias("place_unknown"),
        F.count(F.lit(1)).alias("stored"))
    return counts.unpivot([], counts.columns, "check_name", "n_rows")


PROFILE_HISTORY_SQL = """
WITH f AS (
  SELECT CAST(id AS BIGINT) AS user_id, collected_at, name AS username, location AS user_location,
         description AS user_description, verified IS DISTINCT FROM false AS verified, verified_type
  FROM user_archive
  QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT), collected_at ORDER BY name NULLS FIRST,
          location NULLS FIRST, description NULLS FIRST, user_archive.verified NULLS FIRST,
          verified_type NULLS FIRST) = 1
),
v AS (
  SELECT *, row(username, user_location, user_description, verified, verified_type) AS profile FROM f
),
starts AS (
  SELECT * FROM v WINDOW w AS (PARTITION BY user_id ORDER BY collected_at)
  QUALIFY row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, collected_at AS valid_from,
       lead(collected_at) OVER w AS valid_to, username, user_location, user_description, verified,
       verified_type
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY collected_at)
"""


def _changes(fetches: DataFrame) -> DataFrame:
    """The fetches whose profile differs from the account's fetch before."""
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    profile = F.struct(*[c for c in fetches.columns if c not in KEYS["profile_changes"]])
    # The first fetch has none before it, which counts as a difference.
    same = profile.eqNullSafe(F.lag(profile).over(by_time))
    return fetches.withColumn("_same", same).where(~F.col("_same")).drop("_same")


def profile_history(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every version of each account's profile with the time it held, which the
    insert-only user dimension discards.

    The table ``profile_changes`` keeps when each profile was first seen. ``work``
    is the folder of an earlier run: its table is extended by changes that it lacks,
    also those of late fetches, so a rerun adds nothing. Version numbers and end
    times follow from the stored changes when they are read.
    """
    wh = Warehouse(spark, f"{work or new_work_dir(spark, 'profile-history')}/warehouse")
    users = archive.users(spark, folder).withColumn("id", id_cast("id"))
    raw = [F.col(c) for c in ("name", "location", "description", "verified", "verified_type")]
    fetches = (users_transform(search.first_per(users, ["id", "collected_at"], raw), keep=["collected_at"])
               .withColumnRenamed("collected_at", "valid_from"))
    known = wh.read("profile_changes")
    fetches = fetches.join(known, KEYS["profile_changes"], "left_anti").unionByName(known)
    wh.insert_new("profile_changes", _changes(fetches))
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    return _changes(wh.read("profile_changes")).select(
        "user_id", F.row_number().over(by_time).alias("version"), "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
        "username", "user_location", "user_description", "verified", "verified_type")


PLACE_ROLLUP_SQL = _STORED_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, reach AS (
  SELECT id, id AS up FROM place
  UNION
  SELECT r.id, q.id FROM reach r
  JOIN (SELECT id, unnest(from_json(contained_within, '["VARCHAR"]')) AS parent FROM place) p ON p.id = r.up
  JOIN place q ON q.id = p.parent
)
SELECT q.country, q.place_type, count(DISTINCT s.id) AS tweets
FROM stored s JOIN reach r ON s.geo.place_id = r.id JOIN place q ON q.id = r.up
GROUP BY q.country, q.place_type
"""


def _containing(links: DataFrame) -> DataFrame:
    """All (id, up) pairs that chains of the given ones lead to.

    ``links`` must pair every id with itself too. Each pass doubles the length
    of the chains covered, so long chains take few passes, and loops add no new
    pairs. Each pass is written, which keeps lineage short.
    """
    spark, pairs = links.sparkSession, None
    while True:
        path = new_work_dir(spark, "containing-places")
        links.distinct().write.parquet(path)
        links = spark.read.parquet(path)
        before, pairs = pairs, links.count()
        if pairs == before:
            return links
        links = (links.withColumnRenamed("up", "via")
                 .join(links.select(F.col("id").alias("via"), "up"), "via").select("id", "up"))


def place_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts per country and place type, each also counted for the places
    that contain its own, so that posts from a city count toward its region.

    A post has one place, so posts are counted per place first; only these
    counts meet the place hierarchy.
    """
    order = ["full_name", "country", "place_type", "contained_within"]
    places = search.first_per(archive.places(spark, folder).select("id", *order), ["id"],
                              [F.col(c) for c in order])
    parents = (places.select("id", F.explode(F.from_json("contained_within", "array<string>")).alias("up"))
               .join(places.select(F.col("id").alias("up")), "up", "left_semi").select("id", "up"))
    reach = _containing(parents.unionByName(places.select("id", F.col("id").alias("up"))))
    kinds = (reach.join(places.select(F.col("id").alias("up"), "country", "place_type"), "up")
             .select(F.col("id").alias("place_id"), "country", "place_type").distinct())
    posts = (stored(spark, folder).groupBy(place_id_extract("geo").alias("place_id"))
             .agg(F.count(F.lit(1)).alias("posts")))
    return posts.join(kinds, "place_id").groupBy("country", "place_type").agg(F.sum("posts").alias("tweets"))
