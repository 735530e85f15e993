"""An index from token to posts, so that a search reads no texts.

The index is a warehouse table with a row for each token of each searchable post,
partitioned by the post's creation day and sorted by token. A search for a few
tokens skips the other parts of the files. A token that nearly every post holds
is many rows, never one long list, so no task has to hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyday.functions.columns import day_of, id_cast, text_tokens
from keyday.operators.search import INLINE_KEYWORD_LIMIT, keyword_tokens, searchable
from keyday.operators.sizing import bounded_collect, broadcast_if_small
from keyday.plans.warehouse import Warehouse


def index_posts(wh: Warehouse, posts: DataFrame) -> None:
    """Add the tokens of archive-shaped posts; posts that are indexed already add nothing."""
    tokens = searchable(posts).select(id_cast("id").alias("tweet_id"), day_of("created_at").alias("day"),
                                      F.explode(text_tokens("text")).alias("token"))
    wh.insert_new("token_index", tokens.distinct())


def search_index(wh: Warehouse, keywords: DataFrame) -> DataFrame:
    """(keyword, tweet_id) for every indexed post that holds all tokens of a keyword.

    Equals a search of the texts. ``keywords`` has a ``keyword`` column; one
    without a token finds nothing.
    """
    wanted = keyword_tokens(keywords).select("keyword", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    postings = wh.read("token_index")
    few = bounded_collect(wanted.select("token").distinct(), INLINE_KEYWORD_LIMIT)
    if few is not None:
        postings = postings.where(F.col("token").isin([r.token for r in few]))  # reaches the scan
    held = postings.join(broadcast_if_small(wanted), "token")
    single = held.where("needed = 1").select("keyword", "tweet_id")
    several = (held.where("needed > 1").groupBy("keyword", "tweet_id", "needed").agg(F.count(F.lit(1)).alias("held"))
               .where("held = needed").select("keyword", "tweet_id"))
    return single.unionByName(several)
