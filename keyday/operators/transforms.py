"""Row transforms from raw records to the star schema's typed rows.

Two spellings exist for posts: archive rows carry nested structs, staged rows
carry the same values as JSON text. Both produce the twelve fact columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.functions.columns import (
    edited_flag, edited_flag_from_json, id_cast, metric_columns,
    metric_columns_from_json, place_id_extract, place_id_from_json,
    sensitive_cast, strict_long, timestamp_parse, verified_flag,
)
from keyday.operators.search import first_per

FACT_COLUMNS = ["tweet_id", "possibly_sensitive", "dt", "place_id", "user_id",
                "is_edited", "text", "retweet_cnt", "reply_cnt", "like_cnt",
                "quote_cnt", "impression_cnt"]


def fact_columns(df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Archive-shaped posts to fact rows (plus any ``keep`` columns)."""
    return df.select(
        *keep,
        id_cast("id").alias("tweet_id"),
        sensitive_cast("possibly_sensitive").alias("possibly_sensitive"),
        timestamp_parse("created_at").alias("dt"),
        place_id_extract("geo").alias("place_id"),
        strict_long("author_id", "author id").alias("user_id"),
        edited_flag("edit_history_tweet_ids").alias("is_edited"),
        F.col("text"),
        *metric_columns("public_metrics"),
    )


def fact_transform_staged(staged: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Staged posts (nested values as JSON text) to fact rows."""
    return staged.select(
        *keep,
        id_cast("id").alias("tweet_id"),
        sensitive_cast("possibly_sensitive").alias("possibly_sensitive"),
        timestamp_parse("created_at").alias("dt"),
        place_id_from_json("geo").alias("place_id"),
        strict_long("author_id", "author id").alias("user_id"),
        edited_flag_from_json("edit_history_tweet_ids").alias("is_edited"),
        F.col("text"),
        *metric_columns_from_json("public_metrics"),
    )


def users_transform(users: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Raw or staged accounts to user-dimension rows (plus any ``keep`` columns)."""
    return users.select(
        *keep,
        strict_long("id", "user id").alias("user_id"),
        F.col("location").alias("user_location"),
        F.col("name").alias("username"),
        verified_flag("verified").alias("verified"),
        F.col("verified_type"),
        F.col("description").alias("user_description"),
    )


def places_transform(places: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Raw or staged places to place-dimension rows (plus any ``keep`` columns)."""
    return places.select(*keep, F.col("id").alias("place_id"), "country", "full_name",
                         "place_type")


def latest_profiles(users: DataFrame) -> DataFrame:
    """One account row per id: latest fetch, then smallest name (nulls first),
    then the remaining fields, so the choice never depends on row order."""
    order = [-F.unix_micros("collected_at"), F.col("name"), F.col("location"),
             F.col("description"), F.col("verified"), F.col("verified_type")]
    return first_per(users, ["id"], order)


def canonical_places(places: DataFrame) -> DataFrame:
    """One place row per id: first by full_name, country, place_type, nulls first."""
    order = [F.col("full_name"), F.col("country"), F.col("place_type"),
             F.col("geo"), F.col("contained_within")]
    return first_per(places, ["id"], order)
