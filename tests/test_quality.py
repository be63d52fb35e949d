"""Constraint rules as data-quality counts, on made-up rows with NULLs and repeats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from opsledger.operators import quality


def test_unique_not_null_foreign_key_and_check_rules(spark):
    child = spark.createDataFrame([(1, "a", 5), (1, "a", -1), (2, None, None), (3, "zz", 7), (None, "b", 1)],
                                  "k int, parent string, v int")
    parent = spark.createDataFrame([("a",), ("b",)], "id string")
    report = quality.union_reports([
        quality.unique_violations(child, "child", "pk", ["k"]),
        quality.unique_violations(child, "child", "pair", ["k", "parent"]),
        quality.not_null_violations(child, "child", "k_not_null", "k"),
        quality.foreign_key_violations(child, "child", "fk", ["parent"], parent, ["id"]),
        quality.rule_counts(child, "child", {"v_nonnegative": F.col("v") < 0}),
    ])
    got = {r.rule: r.violations for r in report.collect()}
    # NULL keys never clash; a NULL reference passes; a NULL value passes a check.
    assert got == {"pk": 2, "pair": 2, "k_not_null": 1, "fk": 1, "v_nonnegative": 1}


def test_primary_keys_may_not_be_null(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, None)], "k int, name string")
    report = quality.unique_violations_many(rows, "t", {"pk": ["k"], "unique_name": ["name"]}, primary="pk")
    assert {r.rule: r.violations for r in report.collect()} == {"pk": 4, "unique_name": 0}


def test_first_failed_rule_and_completeness(spark):
    df = spark.createDataFrame([(None, 30), (5, None), (5, 8), (None, None)], "h int, d int")
    reason = quality.first_failed_rule([("missing", F.col("h").isNull()), ("too long", F.col("h") > 4)])
    assert [r.reason for r in df.select(reason.alias("reason")).collect()] == ["missing", "too long", "too long", "missing"]
    shares = {r.column_name: r.share for r in quality.column_completeness(df, "t").collect()}
    assert shares == {"h": Decimal("0.50"), "d": Decimal("0.50")}
    empty = spark.createDataFrame([(None,), (None,), (None,)], "x int")
    assert quality.column_completeness(empty, "t").first().share == Decimal("0.00")
