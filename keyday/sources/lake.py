"""The raw JSON lake: one JSON-lines dataset per entity, partitioned by
keyword and day (``{root}/{entity}/keyword=K/day=D/part-*.json``).

A rerun of a batch replaces its partition (dynamic partition overwrite). A
batch that now has no rows gets a blank line in place of its old lines; JSON
readers skip it, so no stale lines survive. Reads always use a declared schema: keys
bind to columns by name, nested values can be kept as JSON text, and
``keyword`` is read as text so '007' stays '007'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyday.operators.sizing import bounded_collect
from keyday.schemas import LAKE_ENTITIES

PARTITION_FIELDS = [T.StructField("keyword", T.StringType()),
                    T.StructField("day", T.DateType())]

# Batch lists up to this size become partition filters, so only their folders
# are listed and read; longer lists are matched by a join after the scan.
MAX_PRUNED_BATCHES = 100_000


def _with_partitions(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "keyword"] + PARTITION_FIELDS)


class BatchSelector:
    """Which (keyword, day) batches to read, decided once.

    Up to ``MAX_PRUNED_BATCHES`` batches are collected (one small job) into a
    partition filter on keyword and day, and the batch list is broadcast for
    the exact semi-join. A longer list is left to a shuffled semi-join.
    """

    def __init__(self, keys: DataFrame, cond=None):
        self.keys = keys
        self.cond = cond

    @classmethod
    def of(cls, batches: DataFrame) -> "BatchSelector":
        keys = batches.select("keyword", "day").distinct()
        rows = bounded_collect(keys, MAX_PRUNED_BATCHES)
        if rows is None:
            return cls(keys)
        words = sorted({r.keyword for r in rows if r.keyword is not None})
        days = sorted({r.day for r in rows if r.day is not None})
        return cls(F.broadcast(keys), F.col("keyword").isin(words) & F.col("day").isin(days))

    def prune(self, df: DataFrame) -> DataFrame:
        return df if self.cond is None else df.where(self.cond)


class Lake:
    """JSON lake under ``root``. ``fresh=True`` says the root was created by
    this run, so an entity's first write has no older partitions to clear."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fresh = fresh
        self._written: set[str] = set()

    def path(self, entity: str) -> str:
        return f"{self.root}/{entity}"

    def read(self, entity: str, schema: T.StructType = None, mode: str = "FAILFAST",
             corrupt_column: str = None) -> DataFrame:
        """One entity with ``keyword`` and ``day`` columns; empty if never written."""
        schema = _with_partitions(schema or LAKE_ENTITIES[entity])
        reader = self.spark.read.schema(schema).option("mode", mode)
        if corrupt_column:
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
            reader = (self.spark.read.schema(schema).option("mode", mode)
                      .option("columnNameOfCorruptRecord", corrupt_column))
        try:
            return reader.json(self.path(entity))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def read_batches(self, entity: str, batches, schema: T.StructType = None,
                     mode: str = "FAILFAST", corrupt_column: str = None) -> DataFrame:
        """Lines of the given (keyword, day) batches only.

        ``batches`` is a DataFrame with keyword and day columns, or a
        ``BatchSelector`` made once and reused across entities. The batches'
        keywords and days become partition filters, so only their folders are
        parsed, however large the lake grows; a semi-join then drops other
        keyword/day combinations.
        """
        sel = batches if isinstance(batches, BatchSelector) else BatchSelector.of(batches)
        df = sel.prune(self.read(entity, schema, mode, corrupt_column))
        return df.join(sel.keys, ["keyword", "day"], "left_semi")

    def write(self, entity: str, rows: DataFrame, batches: DataFrame) -> None:
        """Land ``rows`` (with keyword and day columns) for the ``batches``
        (keyword, day) being written; replaces those batches' partitions."""
        # One batch's lines go to few tasks (a large batch is split by
        # adaptive execution), so a partition holds a few right-sized files.
        (rows.hint("rebalance", "keyword", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("keyword", "day").json(self.path(entity)))
        if not (self._fresh and entity not in self._written):
            self._clear_stale(entity, rows, batches)
        self._written.add(entity)

    def _clear_stale(self, entity: str, rows: DataFrame, batches: DataFrame) -> None:
        """Replace the partitions of batches that have no rows any more, all in one write."""
        written = rows.select("keyword", "day").distinct()
        emptied = batches.select("keyword", "day").distinct().join(
            written, ["keyword", "day"], "left_anti")
        (emptied.withColumn("value", F.lit("")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("keyword", "day").text(self.path(entity)))

    def counts(self) -> DataFrame:
        """(entity, keyword, day, rows) for every partition with at least one line."""
        parts = []
        for entity in LAKE_ENTITIES:
            parts.append(self.read(entity).groupBy("keyword", "day").agg(
                F.count(F.lit(1)).alias("rows")).select(
                F.lit(entity).alias("entity"), "keyword", "day", "rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
