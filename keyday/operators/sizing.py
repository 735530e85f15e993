"""Size checks in front of broadcasts and driver-side parameter lists.

A side is broadcast only after counting it against a bound; beyond the bound
the join is left to Spark's shuffle joins (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and bytes of text that may be shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_TEXT_LIMIT = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and the text in them are within bounds."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long")
             for f in df.schema if isinstance(f.dataType, T.StringType)]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    return F.broadcast(df) if rows <= limit and (size or 0) <= BROADCAST_TEXT_LIMIT else df


def bounded_collect(df: DataFrame, limit: int):
    """Collect ``df`` if it has at most ``limit`` rows, else return None."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
