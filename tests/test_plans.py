"""Physical plans have the shape the jobs are designed for: no Cartesian products, no
row-at-a-time Python, group limits under top-k windows, filters and pruning at the scan."""

from __future__ import annotations

import inspect

import pytest

from opsledger.jobs import cafes, car_sales, timeline, workforce

REPORTS = {name: fn for module in (car_sales, cafes, workforce, timeline)
           for name, fn in inspect.getmembers(module, inspect.isfunction)
           if fn.__module__ == module.__name__ and not name.startswith("_")
           and "store" not in inspect.signature(fn).parameters}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_cartesian_product_or_row_python(spark, data_dir, name):
    plan = _plan(REPORTS[name](spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    df = cafes.top_venues_per_type(spark, str(data_dir / "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
    best = workforce.best_project_workers(spark, str(data_dir / "sf0.001"))
    best.collect()
    assert "WindowGroupLimit" in _plan(best)


def test_payroll_pushes_filters_and_prunes_columns(spark, data_dir):
    df = workforce.monthly_payroll(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "work_date" in line][0]
    assert "PushedFilters: [IsNotNull(work_date), IsNotNull(is_paid)" in scan or "GreaterThanOrEqual(work_date" in scan
    assert "logged_at" not in scan.split("ReadSchema:")[1]


def test_python_only_where_no_builtin_exists(spark, data_dir):
    root = str(data_dir / "sf0.001")
    assert "ArrowEvalPython" in _plan(timeline.letter_checksum(spark, root))
    for name in ("top_venues_per_type", "brand_year_price", "monthly_payroll", "venue_districts"):
        assert "Python" not in _plan(REPORTS[name](spark, root)), name
