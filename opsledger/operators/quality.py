"""Data quality operators: completeness, keyed rule checks and quarantines.

Every check returns rows (table_name, rule, violations) so checks of many tables union
into one report. Unique checks count every row whose key, all parts non-NULL, occurs on two
or more rows, and for primary keys also every row with a NULL part; foreign-key checks count
non-NULL child keys absent from the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.numeric import share_rounded

REPORT_COLUMNS = ["table_name", "rule", "violations"]


def _report(df: DataFrame, table: str, rule: str, violations: Column) -> DataFrame:
    return df.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def rule_counts(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each row-level rule (expression true means broken; NULL passes), one scan."""
    aggs = [F.count_if(F.coalesce(expr, F.lit(False))).alias(f"r{i}") for i, expr in enumerate(rules.values())]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return counts.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)")) \
        .select("table_name", "rule", F.col("violations").cast("bigint"))


def unique_violations(df: DataFrame, table: str, rule: str, keys: list[str]) -> DataFrame:
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    groups = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return _report(groups, table, rule, F.sum("_n"))


def unique_violations_many(df: DataFrame, table: str, rules: dict[str, list[str]],
                           primary: str | None = None) -> DataFrame:
    """Several unique rules of one table in one aggregation (one shuffle) via grouping sets.

    `primary` names the rule whose key may not be NULL either.

    Each rule's key set is grouped together with a flag saying all its parts are non-NULL;
    `grouping_id()` tells which rule a group belongs to.
    """
    names = list(rules)
    key_cols = list(dict.fromkeys(c for keys in rules.values() for c in keys))
    flags = [f"_ok{i}" for i in range(len(names))]
    flagged = df.select(*key_cols, *[
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in rules[name]]).alias(flag)
        for name, flag in zip(names, flags)])
    all_cols = key_cols + flags
    sets = [rules[name] + [flag] for name, flag in zip(names, flags)]
    groups = flagged.groupingSets(sets, *all_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid"))
    width = len(all_cols)
    gid_of = {}
    for name, keys in zip(names, sets):
        gid_of[name] = sum(1 << (width - 1 - j) for j, c in enumerate(all_cols) if c not in keys)
    rule = F.lit(None).cast("string")
    ok = F.lit(False)
    for (name, gid), flag in zip(gid_of.items(), flags):
        rule = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(rule)
        ok = F.when(F.col("_gid") == gid, F.col(flag)).otherwise(ok)
    broken = groups.select(rule.alias("rule"), ok.alias("_ok"), "_n").filter(
        (F.col("_ok") & (F.col("_n") > 1)) | (~F.col("_ok") & F.col("rule").eqNullSafe(F.lit(primary).cast("string"))))
    per_rule = broken.groupBy("rule").agg(F.sum("_n").alias("violations"))
    spark = df.sparkSession
    all_rules = spark.createDataFrame([(n,) for n in names], "rule string")
    return all_rules.join(per_rule, "rule", "left").select(
        F.lit(table).alias("table_name"), "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def not_null_violations(df: DataFrame, table: str, rule: str, col: str) -> DataFrame:
    return _report(df, table, rule, F.count_if(F.col(col).isNull()))


def foreign_key_violations(child: DataFrame, table: str, rule: str, keys: list[str],
                           parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    keyed = child.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    parent_ids = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    missing = keyed.join(parent_ids, keys, "left_anti")
    return _report(missing, table, rule, F.count(F.lit(1)))


def union_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def assert_no_violations(report: DataFrame, rules: list[str] | None = None) -> None:
    """Fail when any of the named rules (all by default) has violations."""
    broken = report.filter("violations > 0")
    if rules is not None:
        broken = broken.filter(F.col("rule").isin(rules))
    rows = broken.limit(20).collect()
    if rows:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in rows)
        raise ValueError(f"key check failed: {detail}")


def column_completeness(df: DataFrame, table: str) -> DataFrame:
    """Share of non-NULL values of every column, rounded to 2 places, in one scan."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return counts.select(F.lit(table).alias("table_name"), "_rows",
                         F.expr(f"stack({len(cols)}, {stack}) AS (column_name, filled)")) \
        .select("table_name", "column_name",
                share_rounded(F.col("filled"), F.col("_rows")).cast("decimal(3,2)").alias("share"))


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose expression is true (NULL counts as passing)."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr
