"""Load jobs: land, stage and load the star schema, and check each step.

Each job works in a fresh folder under the session's shared root
(``spark.checkpoint.dir``), writes its tables there and returns what it reads
back, so the result reflects the stored state, not the plan that wrote it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyday.functions.columns import id_cast, keyword_date_key, timestamp_parse
from keyday.jobs import DEFAULT_DAY, DEFAULT_KEYWORD
from keyday.operators import search
from keyday.operators.sizing import bounded_collect, broadcast_if_small
from keyday.operators.transforms import (
    canonical_places, fact_columns, latest_profiles, places_transform, users_transform,
)
from keyday.plans import load as L
from keyday.plans.warehouse import ALL_TABLES, Warehouse, one_per_key
from keyday.schemas import STAGING_TABLES
from keyday.session import new_work_dir
from keyday.sources import archive
from keyday.sources.lake import Lake
from keyday.sources.pages import first_copies

DEFAULT_CUTOFF = "2026-03-15T00:00:00Z"

# Reports over up to this many distinct days prune the index to those days.
MAX_REPORTED_DAYS = 10_000

MAPPING_LOAD_SQL = r"""
WITH req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests)
)
SELECT DISTINCT CAST(t.id AS BIGINT) AS tweet_id,
       kw.keyword || '_' || substr(t.created_at, 1, 10) AS keyword_date
FROM tweet_archive t
JOIN kw ON len(kw.ktoks) > 0
       AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
JOIN req r ON r.keyword = kw.keyword AND r.day = CAST(substr(t.created_at, 1, 10) AS DATE)
WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
"""

WAREHOUSE_LOAD_SQL = r"""
WITH req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests)
),
m AS (
  SELECT t.* FROM tweet_archive t
  JOIN kw ON len(kw.ktoks) > 0
         AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  JOIN req r ON r.keyword = kw.keyword AND r.day = CAST(substr(t.created_at, 1, 10) AS DATE)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
),
latest AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1
)
SELECT CAST(id AS BIGINT) AS tweet_id, possibly_sensitive,
       strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS dt,
       geo.place_id AS place_id, CAST(author_id AS BIGINT) AS user_id,
       coalesce(length(edit_history_tweet_ids[2]) > 0, false) AS is_edited, text,
       public_metrics.retweet_count AS retweet_cnt, public_metrics.reply_count AS reply_cnt,
       public_metrics.like_count AS like_cnt, public_metrics.quote_count AS quote_cnt,
       public_metrics.impression_count AS impression_cnt
FROM latest
"""

CHECK_LOADED_SQL = r"""
WITH req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests)
),
idx AS (
  SELECT DISTINCT kw.keyword, CAST(substr(t.created_at, 1, 10) AS DATE) AS day, t.id
  FROM tweet_archive t
  JOIN kw ON len(kw.ktoks) > 0
         AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
)
SELECT r.keyword, r.day, count(idx.id) AS index_rows, count(idx.id) >= 1 AS ok
FROM req r LEFT JOIN idx ON idx.keyword = r.keyword AND idx.day = r.day
GROUP BY r.keyword, r.day
"""

CHECK_LANDED_SQL = CHECK_LOADED_SQL.replace("index_rows", "n_rows")

# Posts each (keyword, day) pair finds, one row per post at its latest fetch.
_FOUND_SQL = r"""
WITH kw AS (
  SELECT keyword, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM (SELECT DISTINCT keyword FROM keyword_requests
        UNION SELECT 'Quorvel' UNION SELECT 'skyrail')
),
found AS (
  SELECT kw.keyword, CAST(substr(t.created_at, 1, 10) AS DATE) AS day, t.*
  FROM tweet_archive t
  JOIN kw ON len(kw.ktoks) > 0
         AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
  QUALIFY row_number() OVER (PARTITION BY kw.keyword, t.id ORDER BY t.collected_at DESC) = 1
),
prof AS (SELECT DISTINCT id FROM user_archive),
pl AS (SELECT DISTINCT id FROM place_archive)
"""

RESTART_LOAD_SQL = _FOUND_SQL + """
, b AS (SELECT * FROM found WHERE keyword = 'Quorvel' AND day = DATE '2026-03-14')
SELECT 'fact_tweets' AS table_name, count(*) AS rows FROM b
UNION ALL SELECT 'mapping_table', count(*) FROM b
UNION ALL SELECT 'dim_users', count(DISTINCT b.author_id) FROM b JOIN prof ON b.author_id = prof.id
UNION ALL SELECT 'dim_places', count(DISTINCT b.geo.place_id) FROM b JOIN pl ON b.geo.place_id = pl.id
"""

KEYWORD_DAY_LOAD_SQL = _FOUND_SQL + """
, n AS (SELECT least(count(*), 5000) AS n FROM found
        WHERE keyword = 'Quorvel' AND day = DATE '2026-03-14')
SELECT 'Quorvel' AS keyword, DATE '2026-03-14' AS day, n AS landed_rows, n AS index_rows,
       n > 0 AS landed_ok, n > 0 AS loaded_ok
FROM n
"""

BACKFILL_SQL = _FOUND_SQL + """
, req AS (
  SELECT keyword, day, max(max_page) AS max_page FROM keyword_requests
  WHERE day >= DATE '2026-03-09' AND day < DATE '2026-03-15' GROUP BY keyword, day
),
n AS (
  SELECT r.keyword, r.day, least(count(f.id), r.max_page * 100) AS n
  FROM req r LEFT JOIN found f ON f.keyword = r.keyword AND f.day = r.day
  GROUP BY r.keyword, r.day, r.max_page
)
SELECT keyword, day, n AS landed_rows, n AS index_rows, n > 0 AS ok FROM n
"""

LAKE_WRITE_SQL = _FOUND_SQL + """
, req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
b AS (SELECT f.* FROM found f JOIN req r ON f.keyword = r.keyword AND f.day = r.day)
SELECT 'tweets' AS entity, keyword, day, count(*) AS rows FROM b GROUP BY keyword, day
UNION ALL
SELECT 'users', keyword, day, count(DISTINCT author_id) FROM b JOIN prof ON b.author_id = prof.id
GROUP BY keyword, day
UNION ALL
SELECT 'places', keyword, day, count(DISTINCT b.geo.place_id) FROM b
JOIN pl ON b.geo.place_id = pl.id GROUP BY keyword, day
"""

STAGE_REPLACE_SQL = _FOUND_SQL + """
, b AS (SELECT * FROM found WHERE keyword = 'skyrail' AND day = DATE '2026-03-14')
SELECT 'staging_tweets' AS table_name, count(*) AS rows FROM b
UNION ALL SELECT 'staging_users', count(DISTINCT b.author_id) FROM b
          JOIN prof ON b.author_id = prof.id
UNION ALL SELECT 'staging_places', count(DISTINCT b.geo.place_id) FROM b
          JOIN pl ON b.geo.place_id = pl.id
"""

TABLE_APPEND_SQL = "SELECT * FROM tweet_archive"

FACT_INSERT_NEW_SQL = r"""
WITH kw AS (
  SELECT DISTINCT regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}_]+') AS ktoks
  FROM keyword_requests
),
m AS (
  SELECT DISTINCT t.* FROM tweet_archive t JOIN kw
    ON len(kw.ktoks) > 0
   AND list_has_all(regexp_extract_all(lower(t.text), '[\p{L}\p{Nd}_]+'), kw.ktoks)
  WHERE t.lang = 'en' AND NOT t.is_retweet AND NOT t.is_reply
),
late AS (
  SELECT * FROM m WHERE collected_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
    AND id NOT IN (SELECT id FROM m WHERE collected_at < TIMESTAMPTZ '2026-03-15 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) = 1
)
SELECT CAST(id AS BIGINT) AS tweet_id, possibly_sensitive,
       strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS dt,
       geo.place_id AS place_id, CAST(author_id AS BIGINT) AS user_id,
       coalesce(length(edit_history_tweet_ids[2]) > 0, false) AS is_edited, text,
       public_metrics.retweet_count AS retweet_cnt, public_metrics.reply_count AS reply_cnt,
       public_metrics.like_count AS like_cnt, public_metrics.quote_count AS quote_cnt,
       public_metrics.impression_count AS impression_cnt
FROM late
"""

USERS_INSERT_NEW_SQL = """
SELECT CAST(id AS BIGINT) AS user_id, location AS user_location, name AS username,
       CASE WHEN verified = false THEN false ELSE true END AS verified, verified_type,
       description AS user_description
FROM user_archive
WHERE collected_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  AND id NOT IN (SELECT id FROM user_archive
                 WHERE collected_at < TIMESTAMPTZ '2026-03-15 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at DESC, name NULLS FIRST,
        location NULLS FIRST, description NULLS FIRST, verified NULLS FIRST,
        verified_type NULLS FIRST) = 1
"""

PLACES_INSERT_NEW_SQL = """
WITH refs AS (
  SELECT geo.place_id AS id, min(substr(created_at, 1, 10)) AS first_day
  FROM tweet_archive WHERE geo.place_id IS NOT NULL GROUP BY 1
)
SELECT p.id AS place_id, p.country, p.full_name, p.place_type
FROM place_archive p JOIN refs r ON p.id = r.id
WHERE r.first_day >= '2026-03-15'
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.full_name NULLS FIRST,
        p.country NULLS FIRST, p.place_type NULLS FIRST) = 1
"""

RESPONSE_PAGE_LOAD_SQL = """
WITH e AS (
  SELECT fetched_at, run_id, page_no, unnest(data) AS t, generate_subscripts(data, 1) AS pos
  FROM collector_pages WHERE data IS NOT NULL
)
SELECT CAST(t.id AS BIGINT) AS tweet_id, t.possibly_sensitive,
       strptime(substr(t.created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') AS dt,
       t.geo.place_id AS place_id, CAST(t.author_id AS BIGINT) AS user_id,
       len(t.edit_history_tweet_ids) >= 2 AS is_edited, t.text,
       t.public_metrics.retweet_count AS retweet_cnt, t.public_metrics.reply_count AS reply_cnt,
       t.public_metrics.like_count AS like_cnt, t.public_metrics.quote_count AS quote_cnt,
       t.public_metrics.impression_count AS impression_cnt
FROM e QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY fetched_at, run_id, page_no, pos) = 1
"""

NIGHTLY_LOADS_SQL = _FOUND_SQL + """
, req AS (SELECT DISTINCT keyword, day FROM keyword_requests),
b AS (SELECT f.id, f.keyword, f.day FROM found f JOIN req r ON f.keyword = r.keyword AND f.day = r.day)
SELECT d.day, count(DISTINCT b.id) AS tweets, count(b.id) AS index_rows
FROM (SELECT DISTINCT day FROM req) d LEFT JOIN b ON b.day <= d.day
GROUP BY d.day
"""


def _tables(spark: SparkSession, folder: str):
    return (archive.tweets(spark, folder), archive.users(spark, folder),
            archive.places(spark, folder))


def run_batches(spark: SparkSession, folder: str, requests: DataFrame, work: str,
                cap: bool = True, stop_after_dimensions: bool = False, fresh: bool = True):
    """Collect, land, check, stage and load every request; return
    (lake, warehouse, landed report, failed batches)."""
    collected = L.collect(*_tables(spark, folder), requests, f"{work}/run", cap=cap)
    return load_collected(spark, collected, requests, work, stop_after_dimensions, fresh)


def load_collected(spark: SparkSession, collected: L.Collected, requests: DataFrame, work: str,
                   stop_after_dimensions: bool = False, fresh: bool = True):
    """``run_batches`` from the landing on, for records that are already collected."""
    lake = Lake(spark, f"{work}/lake", fresh=fresh)
    wh = Warehouse(spark, f"{work}/warehouse")
    L.land(lake, collected, requests)
    # The report is read by every later step, so the lake is counted once for all.
    L.check_landed(lake, requests).write.mode("overwrite").parquet(f"{work}/run/landed")
    landed = spark.read.parquet(f"{work}/run/landed")
    ok_requests = requests.join(landed.where("ok").select("keyword", "day"),
                                ["keyword", "day"], "left_semi")
    staged = L.stage(lake, ok_requests)
    failed = L.load(wh, staged, ok_requests, stop_after_dimensions=stop_after_dimensions)
    return lake, wh, landed, failed


def _index_counts(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Index rows per request. An index row's day is its post's creation day,
    which is the request's day, so only the requested days' partitions of the
    index are read."""
    keys = requests.select("keyword", "day").distinct().withColumn(
        "keyword_date", keyword_date_key("keyword", "day"))
    index = wh.read("mapping_table", with_day=True)
    days = bounded_collect(keys.select("day").distinct(), MAX_REPORTED_DAYS)
    if days is not None:
        index = index.where(F.col("day").isin([r.day for r in days if r.day is not None]))
    counts = (index.join(broadcast_if_small(keys.select("keyword_date")), "keyword_date",
                         "left_semi")
              .groupBy("keyword_date").agg(F.count(F.lit(1)).alias("index_rows")))
    return (keys.join(counts, "keyword_date", "left")
            .select("keyword", "day", F.coalesce("index_rows", F.lit(0)).alias("index_rows")))


def keyword_day_load(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                     day=DEFAULT_DAY, max_page: int = 50) -> DataFrame:
    """Load one keyword-day end to end and report landing and load checks."""
    request = spark.createDataFrame(
        [(keyword, dt.date.fromisoformat(str(day)), 0, max_page)],
        "keyword string, day date, position int, max_page int")
    work = new_work_dir(spark, "keyword-day-load")
    _, wh, landed, _ = run_batches(spark, folder, request, work)
    report = landed.join(_index_counts(wh, request), ["keyword", "day"])
    return report.select("keyword", "day", F.col("n_rows").alias("landed_rows"), "index_rows",
                         (F.col("n_rows") > 0).alias("landed_ok"),
                         (F.col("index_rows") > 0).alias("loaded_ok"))


def backfill(spark: SparkSession, folder: str, as_of: str = "2026-03-15",
             days: int = 6) -> DataFrame:
    """Load every requested keyword on each of the ``days`` days before ``as_of``.

    All batches load in one pass; within it, a key seen in several batches
    keeps the row of the newest day, then the first keyword, which is what
    running them one by one, newest day first, would store.
    """
    end = dt.date.fromisoformat(as_of)
    reqs = search.distinct_requests(archive.requests(spark, folder)).where(
        (F.col("day") >= F.lit(end - dt.timedelta(days=days))) & (F.col("day") < F.lit(end)))
    work = new_work_dir(spark, "backfill")
    _, wh, landed, _ = run_batches(spark, folder, reqs, work)
    report = landed.join(_index_counts(wh, reqs), ["keyword", "day"])
    return report.select("keyword", "day", F.col("n_rows").alias("landed_rows"), "index_rows",
                         (F.col("index_rows") > 0).alias("ok"))


def check_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Land every request's posts, then report per request whether any landed."""
    reqs = archive.requests(spark, folder)
    tweets, users, places = _tables(spark, folder)
    work = new_work_dir(spark, "check-landed")
    lake = Lake(spark, f"{work}/lake", fresh=True)
    L.land(lake, L.collect(tweets, users, places, reqs, f"{work}/run", cap=False), reqs)
    return L.check_landed(lake, reqs)


def check_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Load every request, then report per request whether it has index rows."""
    reqs = archive.requests(spark, folder)
    _, wh, _, _ = run_batches(spark, folder, reqs, new_work_dir(spark, "check-loaded"),
                              cap=False)
    return _index_counts(wh, reqs).withColumn("ok", F.col("index_rows") >= 1)


def lake_write(spark: SparkSession, folder: str) -> DataFrame:
    """Land every request's posts, authors and places twice; report the lake."""
    reqs = archive.requests(spark, folder)
    tweets, users, places = _tables(spark, folder)
    work = new_work_dir(spark, "lake-write")
    lake = Lake(spark, f"{work}/lake", fresh=True)
    collected = L.collect(tweets, users, places, reqs, f"{work}/run", cap=False)
    L.land(lake, collected, reqs)
    L.land(lake, collected, reqs)
    return lake.counts()


def _land_batch(spark: SparkSession, folder: str, lake: Lake, keyword: str, day, work: str,
                cap: bool = False) -> DataFrame:
    request = spark.createDataFrame(
        [(keyword, dt.date.fromisoformat(str(day)), 0, 100)],
        "keyword string, day date, position int, max_page int")
    tweets, users, places = _tables(spark, folder)
    L.land(lake, L.collect(tweets, users, places, request, work, cap=cap), request)
    return request


def stage_json(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
               day=DEFAULT_DAY) -> DataFrame:
    """Land one keyword-day, then read its posts back in the staging shape
    under the declared schema (malformed lines fail the read)."""
    work = new_work_dir(spark, "stage-json")
    lake = Lake(spark, f"{work}/lake", fresh=True)
    request = _land_batch(spark, folder, lake, keyword, day, f"{work}/run")
    staged = L.stage(lake, request, mode="FAILFAST")["tweets"]
    return staged.select(*[f.name for f in STAGING_TABLES["staging_tweets"].fields])


def stage_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two batches in turn; the staging tables end up holding the second only."""
    work = new_work_dir(spark, "stage-replace")
    lake = Lake(spark, f"{work}/lake", fresh=True)
    wh = Warehouse(spark, f"{work}/warehouse")
    first = _land_batch(spark, folder, lake, "Quorvel", "2026-03-13", f"{work}/run1")
    second = _land_batch(spark, folder, lake, "skyrail", "2026-03-14", f"{work}/run2")
    for request in (first, second):
        staged = L.stage(lake, request, mode="FAILFAST")
        wh.restage({f"staging_{entity}": rows for entity, rows in staged.items()})
    counts = [wh.read(t).select(F.lit(t).alias("table_name"),
                                F.lit(1).alias("_one"))
              for t in STAGING_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    present = out.groupBy("table_name").agg(F.count("_one").alias("rows"))
    names = spark.createDataFrame([(t,) for t in STAGING_TABLES], "table_name string")
    return names.join(present, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw tables, then drop and recreate all seven tables (twice);
    report each stored table's columns, after checking every table is empty."""
    wh = Warehouse(spark, new_work_dir(spark, "create-tables"))
    tweets, users, places = _tables(spark, folder)
    wh.create_tables()
    wh.append("staging_tweets", tweets.select(
        "id", "possibly_sensitive", F.lit(None).cast("string").alias("keyword"),
        F.to_json("geo").alias("geo"), "author_id", "created_at",
        F.to_json("edit_history_tweet_ids").alias("edit_history_tweet_ids"), "text",
        F.to_json("public_metrics").alias("public_metrics")))
    wh.append("staging_users", users.select(
        "id", "location", "name", F.col("verified").cast("string").alias("verified"),
        "verified_type", "description"))
    wh.append("staging_places", places)
    wh.create_tables()
    wh.create_tables()
    rows = []
    for name in ALL_TABLES:
        stored = wh.read(name)
        if not stored.isEmpty():
            raise RuntimeError(f"{name} is not empty after being recreated")
        for pos, field in enumerate(stored.schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def table_append(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the rows fetched before ``cutoff``, append the rest with their
    columns in reverse order (bound by name), and return the stored table."""
    rows = archive.tweets(spark, folder)
    cols = rows.columns
    t = F.to_timestamp(F.lit(cutoff))
    path = f"{new_work_dir(spark, 'table-append')}/tweets"
    rows.where(F.col("collected_at") < t).write.mode("overwrite").parquet(path)
    later = rows.where(F.col("collected_at") >= t).select(*reversed(cols))
    stored_order = spark.read.parquet(path).columns
    later.select(*stored_order).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*cols)


def mapping_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the keyword-day index for every request (run twice: the rerun
    inserts nothing) and return the stored index."""
    reqs = archive.requests(spark, folder)
    posts = search.request_batches(archive.tweets(spark, folder), reqs)
    index = posts.select(id_cast("id").alias("tweet_id"), "keyword_date",
                         F.col("day")).distinct()
    work = new_work_dir(spark, "mapping-load")
    # The match runs once; both loads read the found pairs from here.
    index.write.parquet(f"{work}/found")
    index = spark.read.parquet(f"{work}/found")
    wh = Warehouse(spark, f"{work}/warehouse")
    wh.insert_new("mapping_table", index)
    wh.insert_new("mapping_table", index)
    return wh.read("mapping_table")


def _require_none(failed: DataFrame) -> None:
    if bad := failed.limit(5).collect():
        raise ValueError("batches with rows that can't be loaded, for example: "
                         + ", ".join(f"{r.keyword} on {r.day}" for r in bad))


def load_all(spark: SparkSession, folder: str, name: str) -> tuple[Lake, Warehouse]:
    """Load every request's posts (no cap) into a new lake and warehouse.

    Fails if any batch holds a row that can't be loaded: the facts would be
    incomplete without it.
    """
    lake, wh, _, failed = run_batches(spark, folder, archive.requests(spark, folder),
                                      new_work_dir(spark, name), cap=False)
    _require_none(failed)
    return lake, wh


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every request's posts twice; return the stored facts."""
    lake, wh = load_all(spark, folder, "warehouse-load")
    reqs = archive.requests(spark, folder)
    L.load(wh, L.stage(lake, reqs), reqs)
    return wh.read("fact_tweets")


def restart_load(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                 day=DEFAULT_DAY) -> DataFrame:
    """Stop a load after the dimensions, rerun it whole, then run it again;
    report the row count of each warehouse table."""
    request = spark.createDataFrame(
        [(keyword, dt.date.fromisoformat(str(day)), 0, 100)],
        "keyword string, day date, position int, max_page int")
    work = new_work_dir(spark, "restart-load")
    run_batches(spark, folder, request, work, cap=False, stop_after_dimensions=True)
    for _ in range(2):
        run_batches(spark, folder, request, work, cap=False, fresh=False)
    wh = Warehouse(spark, f"{work}/warehouse")
    parts = [wh.read(t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows")
             for t in ("fact_tweets", "dim_users", "dim_places", "mapping_table")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_insert_new(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Second fact load after a first load of everything fetched before
    ``cutoff``: returns the rows it inserts (posts new since the first)."""
    t = F.to_timestamp(F.lit(cutoff))
    matched = search.match_keywords(search.searchable(archive.tweets(spark, folder)),
                                    archive.requests(spark, folder)).drop("keyword")
    wh = Warehouse(spark, new_work_dir(spark, "fact-insert-new"))
    for part in (matched.where(F.col("collected_at") < t),
                 matched.where(F.col("collected_at") >= t)):
        facts = fact_columns(search.latest_per(part, ["id"])).withColumn("day", F.to_date("dt"))
        inserted = wh.insert_new("fact_tweets", facts, return_inserted=True)
    return inserted


def users_insert_new(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Second user load after a first load of accounts fetched before ``cutoff``."""
    t = F.to_timestamp(F.lit(cutoff))
    accounts = archive.users(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "users-insert-new"))
    for part in (accounts.where(F.col("collected_at") < t),
                 accounts.where(F.col("collected_at") >= t)):
        inserted = wh.insert_new("dim_users", users_transform(latest_profiles(part)),
                                 return_inserted=True)
    return inserted


def places_insert_new(spark: SparkSession, folder: str, first_day: str = "2026-03-15") -> DataFrame:
    """Second place load: places referred to only by posts created on or
    after ``first_day``, after a first load of those referred to before it."""
    posts = archive.tweets(spark, folder).select(
        F.col("geo.place_id").alias("id"), F.substring("created_at", 1, 10).alias("_d"))
    known = canonical_places(archive.places(spark, folder))
    wh = Warehouse(spark, new_work_dir(spark, "places-insert-new"))
    for part in (posts.where(F.col("_d") < first_day), posts.where(F.col("_d") >= first_day)):
        ids = part.where(F.col("id").isNotNull()).select("id").distinct()
        inserted = wh.insert_new("dim_places", places_transform(known.join(ids, "id")),
                                 return_inserted=True)
    return inserted


def nightly_loads(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Load the requested days one by one, oldest first, each as one commit.

    Returns for each day how many facts and index rows readers found from its
    commit on. ``work`` is the folder of an earlier run that stopped: days that it
    committed are not loaded again.
    """
    reqs = archive.requests(spark, folder)
    days = bounded_collect(reqs.select("day").distinct(), MAX_REPORTED_DAYS)
    if days is None:
        raise ValueError(f"more than {MAX_REPORTED_DAYS} days to load one by one")
    days = sorted(r.day for r in days)
    wh = Warehouse(spark, f"{work or new_work_dir(spark, 'nightly-loads')}/warehouse")
    done = {r.note for r in wh.log()}
    left = [d for d in days if str(d) not in done]
    if left:
        # The archive is searched once for all nights.
        posts = search.request_batches(archive.tweets(spark, folder), reqs.where(F.col("day").isin(left)))
        path = new_work_dir(spark, "nightly-posts")
        fact_columns(posts, keep=["keyword_date", "day"]).hint("rebalance", "day").write.partitionBy("day").parquet(path)
        posts = spark.read.schema(fact_columns(posts, keep=["keyword_date", "day"]).schema).parquet(path)
    for day in left:
        found = posts.where(F.col("day") == F.lit(day))
        with wh.transaction(note=str(day)):
            wh.insert_new("fact_tweets", one_per_key(found.drop("keyword_date"), ["tweet_id"], []))
            wh.insert_new("mapping_table", found.select("tweet_id", "keyword_date", "day"))
    version = {r.note: r.version for r in wh.log()}
    facts, index = wh.sizes("fact_tweets"), wh.sizes("mapping_table")
    rows = [(d, facts[version[str(d)]], index[version[str(d)]]) for d in days]
    return spark.createDataFrame(rows, "day date, tweets long, index_rows long")


def response_page_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the posts, accounts and places of stored response pages; return the facts.

    The pages hold what a search returned, so nothing is matched or capped again.
    A record keeps the values of the page fetched first. A row that can't be
    loaded fails the load; a run without posts does not.
    """
    pages = archive.pages(spark, folder)
    work = new_work_dir(spark, "response-page-load")
    parts = {}
    for name, records in (("tweets", "data"), ("users", "includes.users"), ("places", "includes.places")):
        first_copies(pages, records).write.parquet(f"{work}/run/collected/{name}")
        parts[name] = spark.read.parquet(f"{work}/run/collected/{name}")
    requests = pages.select("keyword", "day", F.lit(0).alias("position")).distinct()
    _, wh, landed, failed = load_collected(spark, L.Collected(**parts), requests, work)
    _require_none(failed)
    landed.join(_index_counts(wh, requests), ["keyword", "day"]).write.parquet(f"{work}/checks")
    return wh.read("fact_tweets")
