"""Every job that states its result as DuckDB SQL returns exactly that result.

Each ``NAME_SQL`` constant of a job module states what the job ``name`` (or
``name_job``) returns over the raw tables; both run on the same folder and are
compared as bags of rows.
"""

import pytest

from helpers import data_dir, rows_of, sql_rows
from keyday.jobs import audience, audits, columns, loads, pages, requests, slices, stored, streams, warehouse_reports

# Jobs that only read and report; they also run on the odd tables.
READ_ONLY = (audience, audits, columns, pages, requests, slices, stored)
WRITING = (loads, streams, warehouse_reports)


def _pairs(modules):
    out = []
    for mod in modules:
        for const in sorted(vars(mod)):
            if const.startswith("_") or not const.endswith("_SQL"):
                continue
            name = const[:-4].lower()
            fn = getattr(mod, f"{name}_job", None) or getattr(mod, name, None)
            if fn is not None:
                out.append(pytest.param(fn, getattr(mod, const), id=name))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", _pairs(READ_ONLY))
def test_read_only_job_matches_sql(spark, job, sql, folder):
    path = data_dir(folder)
    assert rows_of(job(spark, path)) == sql_rows(path, sql)


@pytest.mark.parametrize("job, sql", _pairs(WRITING))
def test_writing_job_matches_sql(spark, job, sql):
    path = data_dir("sf0.001")
    assert rows_of(job(spark, path)) == sql_rows(path, sql)


def test_every_module_states_some_sql():
    assert all(_pairs([m]) for m in READ_ONLY + WRITING)
