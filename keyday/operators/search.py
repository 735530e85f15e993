"""Collection operators: which archived posts a keyword-day search returns.

The archive stands in for the search service. A post is returned for keyword K
when it is English, neither a retweet nor a reply, and every token of K is one
of its text's tokens (case ignored). These operators express that as filters,
a map-side keyword match and one shuffle per deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyday.functions.columns import (
    TOKEN_PATTERN, day_of, keyword_date_key, text_tokens,
)
from keyday.operators.sizing import bounded_collect, broadcast_if_small

# Keyword lists up to this size are matched inside one projection; longer
# lists are matched with a token join instead.
INLINE_KEYWORD_LIMIT = 512

# Up to this many keywords, rows are first screened with plain substring tests
# on the lower-cased text, so only candidates pay for tokenization. The archive
# holds what searches returned, so with a longer list nearly every post
# contains some keyword and the screen costs more than it saves.
SCREEN_KEYWORD_LIMIT = 3

# Requests spanning up to this many distinct days restrict the archive scan to
# those days (a pushed creation-time range plus an exact day list).
INLINE_DAY_LIMIT = 10_000

# Columns a search returns for a post (author id and edit history included,
# since staging expects them).
SEARCH_FIELDS = ["id", "author_id", "created_at", "text", "possibly_sensitive",
                 "geo", "edit_history_tweet_ids", "public_metrics"]


def searchable(archive: DataFrame) -> DataFrame:
    """English originals only: the language and kind filters of the search."""
    return archive.where((F.col("lang") == "en") & ~F.col("is_retweet")
                         & ~F.col("is_reply"))


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def on_day(df: DataFrame, day, col: str = "created_at") -> DataFrame:
    """Rows created on one UTC calendar day.

    ISO 8601 text orders like time, so the bounds are plain string bounds and
    reach the Parquet scan as pushed filters.
    """
    d = _as_date(day)
    nxt = d + dt.timedelta(days=1)
    return df.where((F.col(col) >= d.isoformat()) & (F.col(col) < nxt.isoformat()))


def on_days(df: DataFrame, days, col: str = "created_at") -> DataFrame:
    """Rows created on any of ``days`` (UTC calendar days).

    The overall range reaches the Parquet scan as pushed filters; the exact
    day list is a cheap test on the text's date prefix.
    """
    ds = sorted({_as_date(d) for d in days})
    if not ds:
        return df.where(F.lit(False))
    lo, hi = ds[0].isoformat(), (ds[-1] + dt.timedelta(days=1)).isoformat()
    kept = (F.col(col) >= lo) & (F.col(col) < hi)
    if len(ds) < (ds[-1] - ds[0]).days + 1:
        kept = kept & F.substring(F.col(col), 1, 10).isin([d.isoformat() for d in ds])
    return df.where(kept)


def trailing_window(df: DataFrame, as_of: str, hours: int = 24,
                    col: str = "created_at") -> DataFrame:
    """Rows created at or after ``as_of`` minus ``hours``; no upper bound."""
    t = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    start = (t - dt.timedelta(hours=hours)).astimezone(dt.timezone.utc)
    bound = start.strftime("%Y-%m-%dT%H:%M:%S.") + f"{start.microsecond // 1000:03d}Z"
    return df.where(F.col(col) >= bound)


def field_select(archive: DataFrame) -> DataFrame:
    return archive.select(*SEARCH_FIELDS)


def keyword_tokens(keywords: DataFrame) -> DataFrame:
    """(keyword, tokens) for each distinct keyword with at least one token."""
    return (keywords.select("keyword").distinct()
            .select("keyword", text_tokens("keyword").alias("tokens"))
            .where(F.size("tokens") > 0))


def _screen(specs: list, text_col: str) -> Column:
    """A necessary condition for any keyword to match: the lower-cased text
    contains each of the keyword's tokens as a substring. A token of the
    lower-cased text that equals a keyword token is such a substring, so no
    match is lost; most non-matching rows skip tokenization."""
    low = F.lower(F.col(text_col))
    cond = F.lit(False)
    for _, toks in specs:
        every = F.lit(True)
        for t in toks:
            every = every & low.contains(t)
        cond = cond | every
    return cond


def _inline_match(posts: DataFrame, specs: list, text_col: str) -> DataFrame:
    if len(specs) <= SCREEN_KEYWORD_LIMIT:
        posts = posts.where(_screen(specs, text_col))
    vocab = sorted({t for _, toks in specs for t in toks})
    hits = F.array_intersect(
        F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TOKEN_PATTERN), 0),
        F.array(*[F.lit(t) for t in vocab]))
    matched = F.array_compact(F.array(*[
        F.when(F.size(F.array_intersect(F.col("_hits"),
                                        F.array(*[F.lit(t) for t in toks])))
               == len(toks), F.lit(k))
        for k, toks in specs]))
    return (posts.withColumn("_hits", hits)
            .select(*posts.columns, F.explode(matched).alias("keyword")))


def _join_match(posts: DataFrame, ktoks: DataFrame, text_col: str) -> DataFrame:
    """Match for long keyword lists, in batches and streams alike.

    A keyword is looked up by its longest token only, so each row meets it at
    most once; the keyword's other tokens are then checked within the row.
    """
    longest = F.array_max(F.transform("tokens", lambda t: F.struct(F.length(t), t.alias("token"))))["token"]
    wanted = broadcast_if_small(ktoks.select("keyword", "tokens", longest.alias("_token")))
    return (posts.withColumn("_tokens", text_tokens(text_col))
            .withColumn("_token", F.explode("_tokens"))
            .join(wanted, "_token")
            .where(F.size(F.array_except("tokens", "_tokens")) == 0)
            .select(*posts.columns, "keyword"))


def holds_keyword(text: str, keyword: str) -> Column:
    """Whether every token of ``keyword`` is one of the text's tokens."""
    wanted = text_tokens(F.lit(keyword))
    return (F.size(wanted) > 0) & (F.size(F.array_except(wanted, text_tokens(text))) == 0)


def match_keywords(posts: DataFrame, keywords: DataFrame,
                   text_col: str = "text") -> DataFrame:
    """One row per (post row, keyword it matches), with a ``keyword`` column.

    ``keywords`` has a ``keyword`` column. Short lists (the usual case: a few
    tracked terms) are turned into literals after a size check and matched
    map-side with no shuffle; long lists fall back to a token join.
    """
    ktoks = keyword_tokens(keywords)
    rows = bounded_collect(ktoks, INLINE_KEYWORD_LIMIT)
    if rows is None:
        return _join_match(posts, ktoks, text_col)
    specs = [(r.keyword, list(r.tokens)) for r in rows]
    if not specs:
        return posts.withColumn("keyword", F.lit(None).cast("string")).where(F.lit(False))
    return _inline_match(posts, specs, text_col)


def match_keyword(posts: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    spark = posts.sparkSession
    return match_keywords(posts, spark.createDataFrame([(keyword,)], "keyword string"),
                          text_col)


def keyword_tag(archive: DataFrame, keywords: DataFrame) -> DataFrame:
    """Matched archive rows stamped with the keyword that found them."""
    return match_keywords(searchable(archive), keywords)


def latest_per(df: DataFrame, keys: list[str], ts: str = "collected_at") -> DataFrame:
    """One row per key: the row with the greatest ``ts``.

    A ``row_number() = 1`` window: column pruning passes through it, so only
    the columns a caller uses are shuffled, and Spark's window group limit
    keeps one row per key in each map task before the shuffle. Rows equal in
    key and ``ts`` must be copies.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def first_per(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the smallest by the ``order`` columns (nulls first)."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r"))
            .select(*keys, "_r.*"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Keyword-day requests without repeats."""
    return requests.select("keyword", "day", "position", "max_page").distinct()


def request_posts(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Archive rows found by each requested keyword-day (repeats kept).

    Adds ``keyword`` and ``day``; rows are joined to the requests on
    (keyword, day) with a size-checked broadcast. When the requests span a
    bounded number of days, only those days are scanned and matched.
    """
    keys = requests.select("keyword", "day").distinct()
    posts = searchable(archive)
    days = bounded_collect(keys.select("day").distinct(), INLINE_DAY_LIMIT)
    if days is not None:
        posts = on_days(posts, [r.day for r in days if r.day is not None])
    matched = match_keywords(posts, keys.select("keyword"))
    matched = matched.withColumn("day", day_of("created_at"))
    return matched.join(broadcast_if_small(keys), ["keyword", "day"])


def request_batches(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's posts, one per id at its latest fetch, with the key."""
    posts = latest_per(request_posts(archive, requests), ["keyword", "day", "id"])
    return posts.withColumn("keyword_date", keyword_date_key("keyword", "day"))


def stored_posts(archive: DataFrame, keywords: DataFrame) -> DataFrame:
    """Posts any listed keyword finds, on any day; one per id, latest fetch."""
    matched = match_keywords(searchable(archive), keywords).drop("keyword")
    return latest_per(matched, ["id"])


def slice_posts(archive: DataFrame, keyword: str, day) -> DataFrame:
    """One keyword-day: matching posts created on ``day``, latest fetch each."""
    posts = on_day(searchable(archive), day)
    return latest_per(match_keyword(posts, keyword).drop("keyword"), ["id"])


def near_cap(posts: DataFrame, caps: DataFrame, group: list[str]) -> DataFrame:
    """Rows of ``posts`` that can be among the ``_cap`` newest posts of their group.

    ``posts`` may hold several fetches of a post and is read twice, so pass a
    stored table. Posts are counted per second of creation, from which follows
    the second that holds each group's last post to keep; older rows are dropped
    where they are read. ``caps`` has the columns of ``group`` and ``_cap``; groups
    without a cap are dropped. A post's creation time is the same in every fetch.
    """
    second = F.substring("created_at", 1, 19).alias("_second")
    seconds = (posts.select(*group, "id", second).distinct()
               .groupBy(*group, "_second").agg(F.count(F.lit(1)).alias("_posts")))
    newer = Window.partitionBy(*group).orderBy(F.col("_second").desc())
    reached = (seconds.withColumn("_upto", F.sum("_posts").over(newer)).join(broadcast_if_small(caps), group)
               .groupBy(*group).agg(F.max(F.when(F.col("_upto") >= F.col("_cap"), F.col("_second"))).alias("_from")))
    # Groups with fewer posts than their cap have no such second and keep all.
    return (posts.join(broadcast_if_small(reached), group)
            .where(F.col("_from").isNull() | (F.col("created_at") >= F.col("_from"))).drop("_from"))


def result_cap(posts: DataFrame, cap, group: list[str], salt_buckets: int = 32) -> DataFrame:
    """Keep the ``cap`` newest posts per group, ranked 1 (newest) upward.

    ``cap`` is an int or a column name. Order: created_at, then numeric id,
    both descending; a malformed id comes last and is left for the load to
    judge. Two-phase top-k: the first pass ranks inside
    (group, salt) so a hot keyword-day is spread over ``salt_buckets`` tasks;
    the second pass ranks at most ``cap * salt_buckets`` survivors per group.
    """
    cap_col = F.col(cap) if isinstance(cap, str) else F.lit(cap)
    posts = posts.withColumn("_tid", F.col("id").try_cast("long"))
    order = [F.col("created_at").desc(), F.col("_tid").desc()]
    salt = F.pmod(F.xxhash64("id"), F.lit(salt_buckets))
    first = (posts.withColumn("_salt", salt)
             .withColumn("_r1", F.row_number().over(
                 Window.partitionBy(*group, "_salt").orderBy(*order)))
             .where(F.col("_r1") <= cap_col).drop("_salt", "_r1"))
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= cap_col).drop("_tid")
