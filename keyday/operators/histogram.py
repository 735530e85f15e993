"""Equal-width histograms with the bin rule of the usual plotting libraries.

Each distinct value is counted once and the counts are stored. The range (two
scalars reach the driver) and the bins both come from these counts.
Empty bins are kept so a chart can be drawn straight from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyday.operators.sizing import broadcast_if_small
from keyday.session import new_work_dir


def _edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Lower edge of bin ``i``; edge ``bins`` is exactly ``hi``."""
    return F.when(i == bins, hi).otherwise(i.cast("double") * ((hi - lo) / bins) + lo)


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """The bin of a value, corrected where rounding put it past an edge."""
    i = F.least(F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(bins - 1))
    return (F.when(x < _edge(i, lo, hi, bins), i - 1)
            .when((i < bins - 1) & (x >= _edge(i + 1, lo, hi, bins)), i + 1)
            .otherwise(i))


def equal_width_histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """(bin, bin_lo, bin_hi, cnt) over the non-NULL, non-NaN values of ``col``.

    lo/hi are the minimum and maximum (widened by 0.5 each when equal, [0, 1]
    when there are no values). Bin i covers [lo + i*w, lo + (i+1)*w); the last
    bin also holds hi. Edges and bin choice follow NumPy's rule exactly,
    including its correction step for values that land on an edge.
    """
    spark = values.sparkSession
    x = F.col(col).cast("double")
    v = values.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    path = new_work_dir(spark, "histogram")
    v.groupBy("x").agg(F.count("*").alias("n")).write.parquet(path)
    v = spark.read.parquet(path)
    stats = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    low, high = F.lit(lo), F.lit(hi)
    counts = v.groupBy(_bin_of(F.col("x"), low, high, bins).alias("bin")).agg(F.sum("n").alias("cnt"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    _edge(F.col("bin"), low, high, bins).alias("bin_lo"),
                    _edge(F.col("bin") + 1, low, high, bins).alias("bin_hi"),
                    F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")))


def histograms_by_group(values: DataFrame, keys: list[str], col: str, bins: int = 50) -> DataFrame:
    """(keys..., counts): each group's ``equal_width_histogram`` counts in bin order.

    A group without values has no row.
    """
    spark = values.sparkSession
    x = F.col(col).cast("double")
    path = new_work_dir(spark, "histograms")
    (values.select(*keys, x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
     .groupBy(*keys, "x").agg(F.count("*").alias("n")).write.parquet(path))
    counted = spark.read.parquet(path)
    widen = F.when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    ranges = counted.groupBy(*keys).agg((F.min("x") - widen).alias("lo"), (F.max("x") + widen).alias("hi"))
    binned = (counted.join(broadcast_if_small(ranges), keys)
              .groupBy(*keys, _bin_of(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
              .agg(F.sum("n").alias("cnt")))
    found = binned.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "cnt"))).alias("found"))
    return found.select(*keys, F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0))).cast("array<bigint>").alias("counts"))
