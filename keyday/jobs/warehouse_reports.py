"""Jobs that answer from the stored warehouse instead of searching the archive.

After a load the keyword-day index says which facts a keyword found on a day.
Both tables are partitioned by day, so one keyword-day reads one day of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyday.functions.columns import keyword_date_key, text_length
from keyday.jobs.loads import load_all
from keyday.jobs.requests import KEYWORD_SEARCH_SQL, REQUEST_POSTS_SQL
from keyday.jobs.slices import VIEW_LIMIT
from keyday.operators.histogram import histograms_by_group
from keyday.operators.sentiment import sentiment_scores
from keyday.operators.sizing import broadcast_if_small
from keyday.plans.token_index import index_posts, search_index
from keyday.plans.warehouse import Warehouse
from keyday.session import new_work_dir
from keyday.sources import archive

BINS = 50

KEYWORD_REMOVAL_SQL = REQUEST_POSTS_SQL + """
, post AS (
  SELECT id, any_value(author_id) AS author_id, any_value(geo.place_id) AS place_id,
         bool_and(keyword = 'skyrail') AS gone
  FROM batch GROUP BY id
),
stored AS (
  SELECT 'mapping_table' AS table_name, keyword = 'skyrail' AS gone FROM batch
  UNION ALL SELECT 'fact_tweets', gone FROM post
  UNION ALL SELECT 'dim_users', bool_and(gone) FROM post
            WHERE author_id IN (SELECT id FROM user_archive) GROUP BY author_id
  UNION ALL SELECT 'dim_places', bool_and(gone) FROM post
            WHERE place_id IN (SELECT id FROM place_archive) GROUP BY place_id
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS removed,
       count(*) FILTER (WHERE NOT gone) AS rows_after
FROM stored GROUP BY table_name
"""

INDEXED_KEYWORD_SEARCH_SQL = KEYWORD_SEARCH_SQL


def indexed_posts(wh: Warehouse, keyword: str, day) -> DataFrame:
    """The stored facts that ``keyword`` found on ``day``, looked up in the index."""
    date = F.lit(str(day)).cast("date")
    found = wh.read("mapping_table", with_day=True).where(
        (F.col("day") == date) & (F.col("keyword_date") == keyword_date_key(F.lit(keyword), date)))
    facts = wh.read("fact_tweets", with_day=True).where(F.col("day") == date).drop("day")
    return facts.join(found.select("tweet_id"), "tweet_id", "left_semi")


def _top(rows: DataFrame, order: list, value: str, k: int = 10) -> DataFrame:
    """(keyword_date, top): the first k values of each keyword-day; a null value keeps its place."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("keyword_date").orderBy(*order)))
    best = F.sort_array(F.collect_list(F.struct("rank", F.col(value).alias("value"))))
    return (ranked.where(F.col("rank") <= k).groupBy("keyword_date")
            .agg(F.transform(best, lambda r: r["value"]).alias("top")))


def keyword_day_report(wh: Warehouse, lexicon: DataFrame) -> DataFrame:
    """Counts, top posts, top countries and four histograms of every stored keyword-day.

    Each post's measures are taken once, however many keywords found it, and are
    stored; all parts of the report aggregate that small table.
    """
    facts = wh.read("fact_tweets", with_day=True)
    places = broadcast_if_small(wh.read("dim_places").select("place_id", "country", F.lit(True).alias("placed")))
    measured = (facts.join(sentiment_scores(facts.select("tweet_id", "text"), lexicon), "tweet_id")
                .join(places, "place_id", "left")
                .select("tweet_id", "day", "possibly_sensitive", "impression_cnt", "country", "placed",
                        text_length("text").alias("length"), "pos_score", "neg_score"))
    path = new_work_dir(wh.spark, "measured-posts")
    wh.read("mapping_table", with_day=True).join(measured, ["tweet_id", "day"]).write.parquet(path)
    posts = wh.spark.read.parquet(path)

    report = posts.groupBy("keyword_date").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if("possibly_sensitive").alias("sensitive"),
        F.count_if(~F.col("possibly_sensitive")).alias("not_sensitive"))
    countries = posts.where("placed").groupBy("keyword_date", "country").agg(F.count(F.lit(1)).alias("cnt"))
    parts = {
        "top_tweets": _top(posts, [F.desc_nulls_last("impression_cnt"), F.asc("tweet_id")], "tweet_id"),
        "top_countries": _top(countries, [F.desc("cnt"), F.asc_nulls_last("country")], "country"),
    }
    for name, part in parts.items():
        report = report.join(part.withColumnRenamed("top", name), "keyword_date", "left")
    report = report.withColumn("top_countries", F.coalesce("top_countries", F.array().cast("array<string>")))

    values = posts.select("keyword_date", F.explode(F.create_map(
        F.lit("impression_bins"), F.when(F.col("impression_cnt") < VIEW_LIMIT, F.col("impression_cnt")).cast("double"),
        F.lit("length_bins"), F.col("length").cast("double"),
        F.lit("pos_bins"), "pos_score", F.lit("neg_bins"), "neg_score")).alias("measure", "value"))
    names = ["impression_bins", "length_bins", "pos_bins", "neg_bins"]
    bins = (histograms_by_group(values, ["keyword_date", "measure"], "value", BINS)
            .groupBy("keyword_date").pivot("measure", names).agg(F.first("counts")))
    none = F.array_repeat(F.lit(0).cast("long"), BINS)
    return report.join(bins, "keyword_date", "left").select(
        *report.columns, *[F.coalesce(n, none).alias(n) for n in names])


def remove_keyword(wh: Warehouse, keyword: str) -> DataFrame:
    """Remove a keyword's index rows and the posts, accounts and places nothing else needs.

    Returns (table_name, rows_before, removed, rows_after). All tables change in one
    commit, and only the parts that lose rows are written anew.
    """
    needed = {
        "mapping_table": lambda rows: rows.where(F.col("keyword_date") != keyword_date_key(F.lit(keyword), "day")),
        "fact_tweets": lambda rows: rows.join(wh.read("mapping_table", with_day=True), ["tweet_id", "day"], "left_semi"),
        "dim_users": lambda rows: rows.join(wh.read("fact_tweets"), "user_id", "left_semi"),
        "dim_places": lambda rows: rows.join(wh.read("fact_tweets"), "place_id", "left_semi"),
    }
    counts = []
    with wh.transaction():
        for name, kept in needed.items():
            before = wh.count(name)
            wh.rewrite(name, kept)
            after = wh.count(name)
            counts.append((name, before, before - after, after))
    return wh.spark.createDataFrame(counts, "table_name string, rows_before long, removed long, rows_after long")


def warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load every request, then report each keyword-day from the stored tables alone."""
    _, wh = load_all(spark, folder, "warehouse-report")
    return keyword_day_report(wh, archive.lexicon(spark, folder))


def keyword_removal(spark: SparkSession, folder: str, keyword: str = "skyrail") -> DataFrame:
    """Load every request, then stop tracking one keyword; report what left each table."""
    _, wh = load_all(spark, folder, "keyword-removal")
    return remove_keyword(wh, keyword)


def indexed_keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the archive by token, then answer every requested keyword from the index alone."""
    wh = Warehouse(spark, new_work_dir(spark, "token-index"))
    index_posts(wh, archive.tweets(spark, folder))
    return search_index(wh, archive.requests(spark, folder).select("keyword"))
