"""Every job with reference SQL returns exactly what the SQL returns, on sf0.01 and on the
odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import inspect

import duckdb
import pytest

from opsledger.compare import diff_spark_with_rows
from opsledger.jobs import cafes, car_sales, streams, timeline, workforce
from opsledger.plans.sql import reference_sql
from opsledger.sources.tables import SCHEMAS

JOBS = {name: fn for module in (car_sales, cafes, workforce, timeline, streams)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")}

# Jobs that must refuse the odd tables: one brand and model there has two descriptions.
FAILS_ON_ODD = {"car_dimension", "car_sales_model_load"}


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = str(data_dir / folder)
    if folder == "odd" and name in FAILS_ON_ODD:
        with pytest.raises(Exception):
            JOBS[name](spark, root).collect()
        return
    expected = _duckdb_rows(root, reference_sql()[name])
    result = JOBS[name](spark, root)
    assert diff_spark_with_rows(result, expected) == []
