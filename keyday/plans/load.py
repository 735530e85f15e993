"""Keyword-day loads: collect, land, check, stage, load, check.

All requested keyword-days run as one Spark job per step rather than one
loop iteration per batch: the archive is scanned once for every keyword, the
batches land in one partitioned write, and each warehouse table gets one
insert-only append. Batches keep their identity through ``keyword`` and
``day`` columns, so checks still report per batch, and a batch whose staged
rows fail validation is left out of the load while the others continue.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.functions.columns import exact_long, keyword_date_key
from keyday.operators import search
from keyday.operators.sizing import broadcast_if_small
from keyday.operators.transforms import (
    canonical_places, fact_transform_staged, latest_profiles, places_transform,
    users_transform,
)
from keyday.plans.warehouse import Warehouse, one_per_key
from keyday.schemas import LAKE_ENTITIES
from keyday.sources.lake import BatchSelector, Lake

PAGE_SIZE = 100  # posts per response page; a batch's cap is max_page pages


@dataclass
class Collected:
    """One run's collected batches, materialized under the run's folder."""
    tweets: DataFrame   # raw post fields + keyword, day
    users: DataFrame    # raw account fields + keyword, day
    places: DataFrame   # raw place fields + keyword, day


def collect(tweets: DataFrame, users: DataFrame, places: DataFrame, requests: DataFrame,
            work: str, cap: bool = True) -> Collected:
    """What the search would return for each request, from the archives.

    Posts: one per id at its latest fetch, optionally capped to the newest
    ``max_page * 100`` per batch. Users and places: the records those posts
    refer to, one per id. Written once as Parquet under ``work`` so the later
    steps reuse it instead of recomputing the match.
    """
    spark = tweets.sparkSession
    reqs = search.distinct_requests(requests)
    posts = search.request_posts(tweets, reqs.select("keyword", "day")).select(
        *search.SEARCH_FIELDS, "collected_at", "keyword", "day")
    batch = ["keyword", "day"]
    if cap:
        caps = reqs.groupBy(*batch).agg((F.max("max_page") * PAGE_SIZE).alias("_cap"))
        posts.write.mode("overwrite").parquet(f"{work}/found")
        near = search.near_cap(spark.read.parquet(f"{work}/found"), caps, batch)
        posts = search.result_cap(search.latest_per(near, [*batch, "id"]).join(broadcast_if_small(caps), batch),
                                  "_cap", batch)
    else:
        posts = search.latest_per(posts, [*batch, "id"])
    posts = posts.select(*search.SEARCH_FIELDS, "keyword", "day")
    posts.write.mode("overwrite").parquet(f"{work}/collected/tweets")
    posts = spark.read.parquet(f"{work}/collected/tweets")

    authors = (posts.where(F.col("author_id").isNotNull())
               .select("keyword", "day", F.col("author_id").alias("id")).distinct())
    # Only the run's authors' fetches are ranked, not the whole account archive.
    wanted = broadcast_if_small(authors.select("id").distinct())
    profiles = latest_profiles(users.join(wanted, "id", "left_semi")).select(
        "id", "name", "location", "description", "verified", "verified_type")
    batch_users = authors.join(profiles, "id")
    batch_users.write.mode("overwrite").parquet(f"{work}/collected/users")

    place_ids = (posts.select("keyword", "day", F.col("geo.place_id").alias("id"))
                 .where(F.col("id").isNotNull()).distinct())
    known = broadcast_if_small(canonical_places(places).select(
        "id", "country", "full_name", "place_type", "geo", "contained_within"))
    batch_places = place_ids.join(known, "id")
    batch_places.write.mode("overwrite").parquet(f"{work}/collected/places")
    return Collected(posts, spark.read.parquet(f"{work}/collected/users"),
                     spark.read.parquet(f"{work}/collected/places"))


def land(lake: Lake, collected: Collected, requests: DataFrame) -> None:
    """Write each batch's posts, users and places as JSON lines."""
    batches = requests.select("keyword", "day").distinct()
    lake.write("tweets", collected.tweets, batches)
    lake.write("users", collected.users, batches)
    lake.write("places", collected.places, batches)


def check_landed(lake: Lake, requests: DataFrame) -> DataFrame:
    """(keyword, day, n_rows, ok) per request: did its posts reach the lake?"""
    reqs = requests.select("keyword", "day").distinct()
    landed = lake.read_batches("tweets", reqs, mode="PERMISSIVE").groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return (reqs.join(landed, ["keyword", "day"], "left")
            .select("keyword", "day", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
            .withColumn("ok", F.col("n_rows") >= 1))


def stage(lake: Lake, requests: DataFrame, mode: str = "PERMISSIVE") -> dict[str, DataFrame]:
    """Read the requested batches back into the three staging shapes.

    In PERMISSIVE mode a malformed line is kept in ``_corrupt`` so the batch
    holding it can be failed alone; FAILFAST fails the read instead.
    """
    batches = BatchSelector.of(requests)
    out = {}
    for entity in LAKE_ENTITIES:
        corrupt = "_corrupt" if mode == "PERMISSIVE" else None
        df = lake.read_batches(entity, batches, mode=mode, corrupt_column=corrupt)
        if corrupt is None:
            df = df.withColumn("_corrupt", F.lit(None).cast("string"))
        out[entity] = df
    return out


def _bad_post_batches(staged: DataFrame) -> DataFrame:
    """Batches whose posts fail validation: malformed line, missing id, or a
    value that does not cast."""
    tid = exact_long("id")
    uid = exact_long("author_id")
    ts = F.try_to_timestamp(F.substring("created_at", 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    metrics = F.from_json("public_metrics", "struct<retweet_count:string,reply_count:string,"
                          "like_count:string,quote_count:string,impression_count:string>")
    bad_metric = F.lit(False)
    for f in ["retweet_count", "reply_count", "like_count", "quote_count", "impression_count"]:
        v = metrics.getField(f)
        bad_metric = bad_metric | (v.isNotNull() & v.try_cast("int").isNull())
    bad = (F.col("_corrupt").isNotNull() | F.col("id").isNull() | tid.isNull()
           | (F.col("author_id").isNotNull() & uid.isNull()) | ts.isNull() | bad_metric)
    return staged.where(bad).select("keyword", "day").distinct()


def _bad_record_batches(staged: DataFrame, key: Column) -> DataFrame:
    """Batches with a malformed account or place line, or one without a valid key."""
    return staged.where(F.col("_corrupt").isNotNull() | key.isNull()).select("keyword", "day").distinct()


def load(wh: Warehouse, staged: dict[str, DataFrame], requests: DataFrame,
         stop_after_dimensions: bool = False) -> DataFrame:
    """Insert-only load of users, places, facts and index from staged batches, in one commit.

    Returns the (keyword, day) batches that were failed and left out. Inside
    one load, a key seen in several batches keeps the row of the batch that
    comes first (newest day, then keyword position), then the smallest values.
    """
    spark = wh.spark
    work = f"{wh.root}/_runs/{uuid.uuid4().hex[:12]}"
    prio = broadcast_if_small(requests.groupBy("keyword", "day").agg(
        F.min("position").alias("_pos")))
    failed = (_bad_post_batches(staged["tweets"])
              .unionByName(_bad_record_batches(staged["users"], exact_long("id")))
              .unionByName(_bad_record_batches(staged["places"], F.col("id"))).distinct())
    failed.write.mode("overwrite").parquet(f"{work}/failed_batches")
    failed = broadcast_if_small(spark.read.parquet(f"{work}/failed_batches"))
    good = {k: v.join(failed, ["keyword", "day"], "left_anti")
            .join(prio, ["keyword", "day"]) for k, v in staged.items()}
    order = [F.col("day").desc(), F.col("_pos").asc()]
    batch_cols = ["keyword", "day", "_pos"]

    with wh.transaction():
        dim_users = users_transform(good["users"], keep=batch_cols)
        wh.insert_new("dim_users", one_per_key(dim_users, ["user_id"], order).drop(*batch_cols))
        dim_places = places_transform(good["places"], keep=batch_cols)
        wh.insert_new("dim_places", one_per_key(dim_places, ["place_id"], order).drop(*batch_cols))
        if stop_after_dimensions:
            return failed

        # Parse and type the staged posts once; facts and index both read this.
        typed = fact_transform_staged(good["tweets"], keep=["keyword", "_pos"]).withColumn(
            "day", F.to_date("dt"))
        typed.write.mode("overwrite").parquet(f"{work}/typed_posts")
        typed = spark.read.parquet(f"{work}/typed_posts")
        wh.insert_new("fact_tweets", one_per_key(typed, ["tweet_id"], order).drop("keyword", "_pos"))
        wh.insert_new("mapping_table", typed.select(
            "tweet_id", keyword_date_key("keyword", "day").alias("keyword_date"), "day").distinct())
    return failed
