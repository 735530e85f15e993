"""The Parquet star schema: facts, two dimensions and the keyword-day index.

Tables live under one root folder (a shared, cluster-visible location). A table
is a set of parts, each a folder of Parquet files that never changes. A log says
which parts belong to which table; one small append to it makes the new parts of
all tables visible together. A reader therefore never sees facts without their
index rows, and a load that stops before its commit leaves everything as it was.
One writer at a time per warehouse.

Loads are insert-only: rows whose key is already stored are never updated, so a
rerun or a retry converges to the same tables. Facts and index are partitioned by
the post's creation day, so the key check of a load reads only the days the batch
touches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyday.operators.sizing import BROADCAST_ROW_LIMIT, bounded_collect, broadcast_if_small
from keyday.schemas import PROFILE_CHANGES, STAGING_TABLES, TOKEN_INDEX, WAREHOUSE_TABLES

# Tables stored with a ``day`` partition column (the post's UTC creation day).
DAY_PARTITIONED = {"fact_tweets", "mapping_table", "token_index"}

# Tables whose files are sorted, so that a filter on the column skips most of them.
SORTED_BY = {"token_index": "token"}

KEYS = {
    "fact_tweets": ["tweet_id"],
    "dim_users": ["user_id"],
    "dim_places": ["place_id"],
    "mapping_table": ["tweet_id", "keyword_date"],
    "token_index": ["token", "tweet_id"],
    "profile_changes": ["user_id", "valid_from"],
}

ALL_TABLES = {**STAGING_TABLES, **WAREHOUSE_TABLES}
SCHEMAS = {**ALL_TABLES, "token_index": TOKEN_INDEX, "profile_changes": PROFILE_CHANGES}

# When a streamed fact was fetched; null for facts of other loads, which nothing replaces.
FETCHED_AT = T.StructField("fetched_at", T.TimestampType())

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                           *(T.StructField(n, T.StringType()) for n in ("commit", "note", "table_name", "part", "kind")),
                           T.StructField("added", T.BooleanType())])

# Parts hold rows with new keys, or earlier fetches that take the place of stored rows when read.
NEW, EARLIER = "new", "earlier"


def _stored_schema(name: str) -> T.StructType:
    fields = list(SCHEMAS[name].fields)
    if name == "fact_tweets":
        fields.append(FETCHED_AT)
    if name in DAY_PARTITIONED:
        fields.append(T.StructField("day", T.DateType()))
    return T.StructType(fields)


def require_keys(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """Fail the write when a key is NULL: a NULL key would be inserted again
    on every load and break uniqueness."""
    for k in keys:
        df = df.withColumn(k, F.when(F.col(k).isNull(), F.raise_error(
            F.lit(f"NULL {k} in load of {table}"))).otherwise(F.col(k)))
    return df


def replace_days(df: DataFrame, path: str) -> None:
    """Write ``df`` over the ``day`` partitions it has rows for."""
    (df.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


@dataclass
class Change:
    """What a commit adds to the tables and takes away, and the parts that they then have."""

    parts: dict[str, dict[str, str]]  # table, part, kind
    entries: list[tuple[str | None, str | None, str | None, bool]] = field(default_factory=list)

    def add(self, table: str, part: str, kind: str) -> None:
        self.parts.setdefault(table, {})[part] = kind
        self.entries.append((table, part, kind, True))

    def remove(self, table: str, part: str) -> None:
        self.entries.append((table, part, self.parts[table].pop(part), False))


class Warehouse:
    """Staging and warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._open: Change | None = None

    def log(self) -> list:
        """All entries of the log in the order of their commits."""
        rows = sorted(self._read(f"{self.root}/_log", LOG_SCHEMA).collect(), key=lambda r: (r.version, r.added))
        if len({r.version for r in rows}) != len({r.commit for r in rows}):
            raise RuntimeError(f"two writers committed to {self.root} at the same time")
        return rows

    def _parts(self, version: int | None = None) -> dict[str, dict[str, str]]:
        """Parts and their kinds of each table, by the open transaction or as of a version."""
        if self._open is not None and version is None:
            return self._open.parts
        state = Change({})
        for r in self.log():
            if r.part is not None and (version is None or r.version <= version):
                state.add(r.table_name, r.part, r.kind) if r.added else state.remove(r.table_name, r.part)
        return state.parts

    @contextmanager
    def transaction(self, note: str | None = None) -> Iterator[None]:
        """All writes inside become visible together at its end, and none if it fails.

        Reads inside see the writes before them. A transaction inside another
        one is part of it. ``note`` is kept in the log.
        """
        if self._open is not None:
            yield
            return
        self._open = change = Change(self._parts())
        try:
            yield
        finally:
            self._open = None
        if change.entries or note is not None:
            version = max((r.version for r in self.log()), default=0) + 1
            commit = uuid.uuid4().hex
            rows = [dict(zip(LOG_SCHEMA.names, (version, commit, note, *entry)))
                    for entry in change.entries or [(None, None, None, True)]]
            entries = F.from_json(F.lit(json.dumps(rows)), T.ArrayType(LOG_SCHEMA))
            self.spark.range(1).coalesce(1).select(F.inline(entries)).write.mode("append").parquet(f"{self.root}/_log")

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._empty(schema)

    def _empty(self, schema: T.StructType) -> DataFrame:
        """No rows, in a form that Spark takes out of plans."""
        return self.spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))

    def _rows(self, name: str, parts) -> DataFrame:
        """All rows of the given parts, with a ``part`` column."""
        schema = T.StructType([*_stored_schema(name).fields, T.StructField("part", T.StringType())])
        if not parts:
            return self._empty(schema)
        folder = f"{self.root}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/part={p}" for p in sorted(parts)))
        return rows.select(*schema.names)

    def _current(self, name: str, version: int | None = None) -> DataFrame:
        """A table's rows; where earlier fetches of a row were added later, the earliest counts."""
        parts = self._parts(version).get(name, {})
        rows = self._rows(name, [p for p, kind in parts.items() if kind == NEW])
        late = [p for p, kind in parts.items() if kind == EARLIER]
        if late:
            earliest = one_per_key(self._rows(name, late), KEYS[name], [F.asc("fetched_at")])
            key = [*KEYS[name], "day"]
            rows = rows.join(broadcast_if_small(earliest.select(*key)), key, "left_anti").unionByName(earliest)
        return rows.drop("part")

    def read(self, name: str, with_day: bool = False, version: int | None = None) -> DataFrame:
        """A stored table, now or as of a version (empty with its schema when not created yet)."""
        columns = SCHEMAS[name].names
        return self._current(name, version).select(*columns, *(["day"] if with_day and name in DAY_PARTITIONED else []))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def sizes(self, name: str) -> dict[int, int]:
        """How many rows of a table a reader found after each commit.

        Earlier fetches take the place of other rows and don't count.
        """
        log = [r for r in self.log() if r.kind != EARLIER]
        own = {r.part for r in log if r.table_name == name}
        rows = {r.part: r["count"] for r in self._rows(name, own).groupBy("part").count().collect()}
        size, after = 0, {}
        for r in log:
            if r.table_name == name:
                size += rows[r.part] if r.added else -rows[r.part]
            after[r.version] = size
        return after

    def _write(self, name: str, df: DataFrame, kind: str = NEW) -> str:
        """Write a part, columns bound by name; without rows it isn't added to the table."""
        part = uuid.uuid4().hex
        path = f"{self.root}/{name}/part={part}"
        if name == "fact_tweets" and "fetched_at" not in df.columns:
            df = df.withColumn("fetched_at", F.lit(None).cast("timestamp"))
        df = df.select(*_stored_schema(name).names)
        if name in DAY_PARTITIONED:
            # Rows of one day go to few tasks (a busy day is split by adaptive
            # execution), so each day folder gets a few right-sized files
            # instead of one small file per task.
            df = df.hint("rebalance", "day")
            if name in SORTED_BY:
                df = df.sortWithinPartitions("day", SORTED_BY[name])
            df.write.partitionBy("day").parquet(path)
        else:
            df.write.parquet(path)
        if not self._read(path, _stored_schema(name)).isEmpty():
            self._open.add(name, part, kind)
        return part

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; stored rows are untouched."""
        with self.transaction():
            self._write(name, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Let a table hold the rows of ``df`` only."""
        with self.transaction():
            before = list(self._parts().get(name, {}))
            self._write(name, df)
            for part in before:
                self._open.remove(name, part)

    def restage(self, tables: dict[str, DataFrame]) -> None:
        """Replace all staging tables together."""
        if set(tables) != set(STAGING_TABLES):
            raise ValueError(f"all of {', '.join(STAGING_TABLES)} are replaced together")
        with self.transaction():
            for name, df in tables.items():
                self.replace(name, df)

    def create_tables(self, names=None) -> None:
        """Drop and recreate tables, empty, with their fixed columns."""
        with self.transaction():
            for name in names or ALL_TABLES:
                for part in list(self._parts().get(name, {})):
                    self._open.remove(name, part)

    def compact(self, name: str) -> None:
        """Write a table's parts as one, with earlier fetches merged in. Readers find the same rows.

        The replaced parts stay on disk for readers of earlier versions.
        """
        if len(self._parts().get(name, {})) > 1:
            self.replace(name, self._current(name))

    def rewrite(self, name: str, kept: Callable[[DataFrame], DataFrame]) -> None:
        """Drop the rows that ``kept`` leaves out; only parts that lose rows are written anew."""
        with self.transaction():
            parts = dict(self._parts().get(name, {}))
            rows = self._rows(name, parts)
            counts = lambda df: {r.part: r["count"] for r in df.groupBy("part").count().collect()}
            before, after = counts(rows), counts(kept(rows))
            for kind in (NEW, EARLIER):
                shrunk = [p for p in parts if parts[p] == kind and before.get(p) != after.get(p)]
                if any(p in after for p in shrunk):
                    self._write(name, kept(self._rows(name, shrunk)), kind)
                for part in shrunk:
                    self._open.remove(name, part)

    def _aside(self, df: DataFrame) -> DataFrame:
        """``df`` written once, so that the steps of an insert don't derive its rows again."""
        path = f"{self.root}/_batches/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _stored_matches(self, name: str, incoming: DataFrame, *columns: str) -> tuple[DataFrame, list[str]]:
        """Keys (and ``columns``) of stored rows that ``incoming`` may meet, and the columns to join on.

        For day-partitioned tables only the days ``incoming`` falls on are read.
        """
        target, keys = self._current(name), list(KEYS[name])
        if name in DAY_PARTITIONED:
            keys.append("day")
            # As literals the days prune the table's partitions before the scan.
            found = bounded_collect(incoming.select("day").distinct(), 10_000)
            if found is not None:
                target = target.where(F.col("day").isin([r.day for r in found]))
        stored, incoming_keys = target.select(*keys, *columns), incoming.select(*keys)
        if incoming_keys.count() <= BROADCAST_ROW_LIMIT:
            # Few incoming keys: find which of them are stored with a broadcast
            # semi-join (the table is scanned, not shuffled), then use only those.
            stored = F.broadcast(stored.join(F.broadcast(incoming_keys), keys, "left_semi"))
        return stored, keys

    def insert_new(self, name: str, incoming: DataFrame, return_inserted: bool = False):
        """Insert rows whose key is not stored yet; ``incoming`` must already hold one row per key.

        With ``return_inserted`` the new rows are returned as stored.
        """
        incoming = self._aside(incoming)
        with self.transaction():
            stored, keys = self._stored_matches(name, incoming)
            new = incoming.join(stored, keys, "left_anti")
            part = self._write(name, require_keys(new, KEYS[name], name))
        if return_inserted:
            return self._read(f"{self.root}/{name}/part={part}", _stored_schema(name)).select(*SCHEMAS[name].names)
        return None

    def insert_earliest(self, incoming: DataFrame) -> None:
        """Insert streamed facts, one row per post with ``fetched_at``, in whatever order they arrive.

        New posts are inserted. An earlier fetch of a post that was streamed before is
        added beside it and counts from then on; nothing stored is written again.
        Facts of other loads stay as they are.
        """
        incoming = self._aside(incoming)
        with self.transaction():
            stored, keys = self._stored_matches("fact_tweets", incoming, "fetched_at")
            known = stored.withColumnRenamed("fetched_at", "known_at").withColumn("known", F.lit(True))
            met = incoming.join(known, keys, "left")
            self._write("fact_tweets", require_keys(met.where("known is null"), ["tweet_id"], "fact_tweets"))
            self._write("fact_tweets", met.where(F.col("fetched_at") < F.col("known_at")), EARLIER)


def one_per_key(df: DataFrame, keys: list[str], priority: list) -> DataFrame:
    """Keep one row per key: the first by ``priority``, then by every other
    column, so the choice never depends on row order or partitioning."""
    others = [F.col(c).asc_nulls_first() for c in df.columns
              if c not in keys and not c.startswith("_")]
    w = Window.partitionBy(*keys).orderBy(*priority, *others)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
