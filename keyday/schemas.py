"""Declared schemas of raw records, staging tables and the star schema.

Nothing is ever inferred: an empty landed file must still read with the right
columns, and JSON keys bind to these columns by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

METRICS = T.StructType([
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("reply_count", T.IntegerType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("quote_count", T.IntegerType()),
    T.StructField("impression_count", T.IntegerType()),
])

GEO = T.StructType([T.StructField("place_id", S)])

# A post as the search returns it (and as it lands in the lake, plus keyword).
RAW_TWEET = T.StructType([
    T.StructField("id", S),
    T.StructField("author_id", S),
    T.StructField("created_at", S),
    T.StructField("text", S),
    T.StructField("possibly_sensitive", T.BooleanType()),
    T.StructField("geo", GEO),
    T.StructField("edit_history_tweet_ids", T.ArrayType(S)),
    T.StructField("public_metrics", METRICS),
])

RAW_USER = T.StructType([
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("location", S),
    T.StructField("description", S),
    T.StructField("verified", T.BooleanType()),
    T.StructField("verified_type", S),
])

RAW_PLACE = T.StructType([
    T.StructField("id", S),
    T.StructField("country", S),
    T.StructField("full_name", S),
    T.StructField("place_type", S),
    T.StructField("geo", S),
    T.StructField("contained_within", S),
])

# Staging: one batch at a time, nested values kept as JSON text.
STAGING_TWEETS = T.StructType([
    T.StructField("id", S),
    T.StructField("possibly_sensitive", T.BooleanType()),
    T.StructField("keyword", S),
    T.StructField("geo", S),
    T.StructField("author_id", S),
    T.StructField("created_at", S),
    T.StructField("edit_history_tweet_ids", S),
    T.StructField("text", S),
    T.StructField("public_metrics", S),
])

STAGING_PLACES = T.StructType([
    T.StructField("id", S),
    T.StructField("geo", S),
    T.StructField("country", S),
    T.StructField("full_name", S),
    T.StructField("contained_within", S),
    T.StructField("place_type", S),
])

STAGING_USERS = T.StructType([
    T.StructField("id", S),
    T.StructField("location", S),
    T.StructField("name", S),
    T.StructField("verified", S),
    T.StructField("verified_type", S),
    T.StructField("description", S),
])

FACT_TWEETS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("possibly_sensitive", T.BooleanType()),
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("place_id", S),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_edited", T.BooleanType()),
    T.StructField("text", S),
    T.StructField("retweet_cnt", T.IntegerType()),
    T.StructField("reply_cnt", T.IntegerType()),
    T.StructField("like_cnt", T.IntegerType()),
    T.StructField("quote_cnt", T.IntegerType()),
    T.StructField("impression_cnt", T.IntegerType()),
])

DIM_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_location", S),
    T.StructField("username", S),
    T.StructField("verified", T.BooleanType()),
    T.StructField("verified_type", S),
    T.StructField("user_description", S),
])

DIM_PLACES = T.StructType([
    T.StructField("place_id", S),
    T.StructField("country", S),
    T.StructField("full_name", S),
    T.StructField("place_type", S),
])

MAPPING_TABLE = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("keyword_date", S),
])

# Which posts hold a token; one row for each pair.
TOKEN_INDEX = T.StructType([
    T.StructField("token", S),
    T.StructField("tweet_id", T.LongType()),
])

# An account's profile from the fetch on that first showed it.
PROFILE_CHANGES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("username", S),
    T.StructField("user_location", S),
    T.StructField("user_description", S),
    T.StructField("verified", T.BooleanType()),
    T.StructField("verified_type", S),
])

STAGING_TABLES = {
    "staging_tweets": STAGING_TWEETS,
    "staging_places": STAGING_PLACES,
    "staging_users": STAGING_USERS,
}

WAREHOUSE_TABLES = {
    "fact_tweets": FACT_TWEETS,
    "dim_users": DIM_USERS,
    "dim_places": DIM_PLACES,
    "mapping_table": MAPPING_TABLE,
}

# Landed entities and the schema each is read back with.
LAKE_ENTITIES = {
    "tweets": STAGING_TWEETS,
    "users": STAGING_USERS,
    "places": STAGING_PLACES,
}
