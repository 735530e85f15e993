"""Daily loads as restartable Structured Streaming queries.

The archive (or a folder of response pages) is read as a file stream. The daily
increment appends to the warehouse, which merges earlier fetches when it is read.
The other streams add their rows, with fetch times, to a table of arrivals, and
derive the days they touch again from all arrivals of those days. So results
depend neither on the order of the files nor on restarts, and no state is held
in memory; the streaming checkpoint records which input files are done.
No watermark is used: posts arrive up to days late, and none may be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyday.functions.columns import id_cast, keyword_date_key
from keyday.operators import search
from keyday.operators.sizing import bounded_collect, broadcast_if_small
from keyday.operators.transforms import (
    canonical_places, fact_columns, latest_profiles, places_transform, users_transform,
)
from keyday.plans.warehouse import Warehouse, one_per_key, replace_days
from keyday.sources.pages import flatten_tweets

# Up to this many touched days prune the stored tables; with more, all days are derived again.
INLINE_DAYS = 10_000


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class Arrivals:
    """Everything a stream has found so far, by micro-batch and ``day``."""

    def __init__(self, path: str):
        self.path = path

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch's rows and return them; a replay replaces them."""
        path = f"{self.path}/batch={batch_id}"
        rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def of_days(self, added: DataFrame) -> tuple[DataFrame, Column]:
        """All arrivals of the days in ``added``, and the condition that selects these days."""
        days = bounded_collect(added.select("day").distinct(), INLINE_DAYS)
        touched = F.lit(True) if days is None else F.col("day").isin([r.day for r in days])
        return added.sparkSession.read.schema(added.schema).parquet(self.path).where(touched).select(*added.columns), touched


def _load_dimensions(wh: Warehouse, facts: DataFrame, users: DataFrame,
                     places: DataFrame) -> None:
    """Insert the account and place records that ``facts`` refer to and that
    are not stored yet, so no stored fact points ahead of its dimensions."""
    if users is not None:
        authors = broadcast_if_small(
            facts.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("id")).distinct())
        profiles = latest_profiles(users.join(authors, "id", "left_semi"))
        wh.insert_new("dim_users", users_transform(profiles))
    if places is not None:
        ids = broadcast_if_small(
            facts.where(F.col("place_id").isNotNull())
            .select(F.col("place_id").alias("id")).distinct())
        known = canonical_places(places.join(ids, "id", "left_semi"))
        wh.insert_new("dim_places", places_transform(known))


def daily_incremental(spark: SparkSession, source: str, schema, requests: DataFrame,
                      warehouse_root: str, checkpoint: str, max_files_per_batch: int = 100_000,
                      users: DataFrame = None, places: DataFrame = None) -> Warehouse:
    """Stream archive rows from ``source`` (a path or glob of Parquet files)
    into facts and index. Facts keep the row fetched first per post, in whatever
    order the files arrive; the index holds distinct (post, keyword-day) pairs of
    the requests. Facts that other loads stored stay. Each micro-batch appends what
    is new and is one commit, so a replayed one changes nothing.

    With the ``users`` and ``places`` archives given, each micro-batch first
    inserts the profiles and places its new facts refer to. Returns the
    warehouse; running again with the same checkpoint only loads files that
    arrived since the last run.
    """
    wh = Warehouse(spark, warehouse_root)
    reqs = requests.select("keyword", "day").distinct()
    reqs.write.mode("overwrite").parquet(f"{warehouse_root}/_requests")
    earliest = [F.col("collected_at").asc()]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        found = fact_columns(search.request_posts(batch, s.read.parquet(f"{warehouse_root}/_requests")),
                             keep=["keyword", "day", "collected_at"])
        path = f"{warehouse_root}/_found/{batch_id}"
        one_per_key(found, ["keyword", "day", "tweet_id"], earliest).write.mode("overwrite").parquet(path)
        found = s.read.parquet(path)
        if found.isEmpty():
            return
        with wh.transaction():
            _load_dimensions(wh, found, users, places)
            first = one_per_key(found.drop("keyword"), ["tweet_id"], earliest)
            wh.insert_earliest(first.withColumnRenamed("collected_at", "fetched_at"))
            wh.insert_new("mapping_table", found.select(
                "tweet_id", keyword_date_key("keyword", "day").alias("keyword_date"), "day").distinct())

    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_batch).parquet(source))
    _run(stream.writeStream.foreachBatch(load_batch), checkpoint)
    return wh


def stream_keyword_day_counts(spark: SparkSession, source: str, schema, requests: DataFrame,
                              table: str, checkpoint: str) -> DataFrame:
    """Keep distinct-post counts per keyword-day current as archive rows stream in.

    Every micro-batch counts the days it touches again, from the stored arrivals.
    Returns the counts: keyword_date, cnt.
    """
    keys = requests.select("keyword", "day").distinct()
    arrivals = Arrivals(f"{table}-arrivals")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        found = search.request_posts(batch, keys).select("keyword", "day", "id").distinct()
        arrived, _ = arrivals.of_days(arrivals.add(found, batch_id))
        replace_days(arrived.distinct().groupBy("keyword", "day").agg(F.count(F.lit(1)).alias("cnt")), table)

    _run(spark.readStream.schema(schema).parquet(source).writeStream.foreachBatch(count_batch), checkpoint)
    stored = spark.read.schema("keyword string, cnt long, day date").parquet(table)
    return stored.select(keyword_date_key("keyword", "day").alias("keyword_date"), "cnt")


def stream_page_flatten(spark: SparkSession, source: str, schema, table: str,
                        checkpoint: str) -> DataFrame:
    """Land posts from response pages as they arrive: one row per
    (keyword, day, post), keeping the counters of the earliest-fetched copy,
    whichever page arrives first. Returns the stored posts."""
    arrivals = Arrivals(f"{table}-arrivals")
    key = ["keyword", "day", "tweet_id"]
    earliest = [F.col("fetched_at").asc(), F.col("run_id").asc(), F.col("page_no").asc()]
    columns = [*key, "impression_cnt", "like_cnt"]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (flatten_tweets(batch, keep=("fetched_at",))
                .select("keyword", "day", "run_id", "page_no", "fetched_at",
                        id_cast("id").alias("tweet_id"),
                        F.col("public_metrics.impression_count").alias("impression_cnt"),
                        F.col("public_metrics.like_count").alias("like_cnt")))
        arrived, _ = arrivals.of_days(arrivals.add(one_per_key(rows, key, earliest), batch_id))
        replace_days(one_per_key(arrived, key, earliest).select(*columns), table)

    _run(spark.readStream.schema(schema).parquet(source).writeStream.foreachBatch(load_batch), checkpoint)
    return (spark.read.schema("keyword string, tweet_id long, impression_cnt int, like_cnt int, day date")
            .parquet(table).select(*columns))
