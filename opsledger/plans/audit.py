"""Data-quality reports over the raw feeds.

The raw inputs carry key, domain and reference rules that a relational load would enforce
on insert. These jobs count the rows breaking each rule instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.operators import quality
from opsledger.plans.cafes import VENUE_TYPES


def constraint_audit(car_sales_raw: DataFrame, cafe_reports: DataFrame, cafe_menus: DataFrame,
                     work_logs: DataFrame, work_entries: DataFrame, employees: DataFrame,
                     projects: DataFrame) -> DataFrame:
    """(table_name, rule, violations) for every declared rule of the raw inputs.

    Row-level rules of a table are counted in one scan; unique rules count every row whose
    non-NULL key occurs twice or more; reference rules count non-NULL keys absent from the
    parent table.
    """
    q = quality
    reports = [
        q.unique_violations(car_sales_raw, "car_sales_raw", "id_unique", ["id"]),
        q.rule_counts(car_sales_raw, "car_sales_raw", {"auto_has_comma": F.instr("auto", ",") == 0}),
        q.unique_violations(cafe_reports, "cafe_reports", "day_unique", ["cafe_name", "report_date"]),
        q.rule_counts(cafe_reports, "cafe_reports", {
            "type_domain": ~F.col("type").isin(VENUE_TYPES),
            "check_nonnegative": F.col("avg_check") < 0}),
        q.unique_violations(cafe_menus, "cafe_menus", "name_unique", ["cafe_name"]),
        q.unique_violations(work_logs, "work_logs", "id_unique", ["id"]),
        q.foreign_key_violations(work_logs, "work_logs", "employee_fk", ["employee_id"], employees, ["id"]),
        q.foreign_key_violations(work_logs, "work_logs", "project_fk", ["project_id"], projects, ["id"]),
        q.rule_counts(work_logs, "work_logs", {
            "hours_range": (F.col("work_hours") < 1) | (F.col("work_hours") > 24)}),
        q.rule_counts(work_entries, "work_entries", {"employee_not_null": F.col("employee_id").isNull()}),
        q.rule_counts(projects, "projects", {"active_not_null": F.col("is_active").isNull()}),
    ]
    return q.union_reports(reports)


def raw_column_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Share of non-NULL values of every column of the given tables."""
    return quality.union_reports([quality.column_completeness(df, name) for name, df in tables.items()])
