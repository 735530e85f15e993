"""The stored history of account profiles: extended by later runs, also by late fetches."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import data_dir, rows_of, sql_rows
from keyday.jobs import stored
from keyday.plans.warehouse import Warehouse
from keyday.session import new_work_dir
from keyday.sources import archive

FOLDER = data_dir("sf0.001")


def test_history_grows_with_the_archive_and_a_rerun_adds_nothing(spark, tmp_path):
    want, work = sql_rows(FOLDER, stored.PROFILE_HISTORY_SQL), new_work_dir(spark, "history-test")
    # The first run lacks every third fetch, so the second one finds late fetches between stored ones.
    early = archive.users(spark, FOLDER).where(F.pmod(F.unix_micros("collected_at"), F.lit(3)) != 0)
    early.write.parquet(f"{tmp_path}/user_archive.parquet")
    assert rows_of(stored.profile_history(spark, str(tmp_path), work)) != want
    assert rows_of(stored.profile_history(spark, FOLDER, work)) == want
    commits = len(Warehouse(spark, f"{work}/warehouse").log())
    assert rows_of(stored.profile_history(spark, FOLDER, work)) == want
    assert len(Warehouse(spark, f"{work}/warehouse").log()) == commits


def test_history_outlives_the_archive(spark, tmp_path):
    """A later archive without the earlier fetches; the account is made up for this test."""
    work = new_work_dir(spark, "history-test")
    schema = archive.users(spark, FOLDER).schema
    day = lambda n: dt.datetime(2026, 3, n)
    for run, fetches in enumerate([[("old", 1), ("new", 2)], [("new", 3), ("old", 4)]]):
        rows = [{"id": "7", "name": name, "collected_at": day(n)} for name, n in fetches]
        rows = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{run}/user_archive.parquet")
        found = stored.profile_history(spark, f"{tmp_path}/{run}", work)
    assert [(r.version, r.username, r.valid_from, r.valid_to) for r in found.sort("version").collect()] == [
        (1, "old", day(1), day(2)), (2, "new", day(2), day(4)), (3, "old", day(4), None)]
