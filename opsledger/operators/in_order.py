"""Running totals and last seen values over all rows in order, without one task for all of them.

Rows are dealt out by ranges of their order, so a group of any size spreads over many
partitions. Each partition is summed up first; what came before it is then one small row per
partition, which its own rows add to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.sources.store import TableStore


def carry_forward(rows: DataFrame, group: list[str], order: list[str], store: TableStore, table: str,
                  totals: dict[str, str] | None = None, last: dict[str, str] | None = None) -> DataFrame:
    """Return `rows` with new columns that look back over each group, the row itself included.

    `totals` maps new names to the columns they add up, `last` maps new names to the columns whose
    latest value other than NULL they repeat. `group` and `order` together name one row each, and `order` holds no
    NULL. The dealt rows are stored as `table`, so both passes see the same partitions.
    """
    totals, last = totals or {}, last or {}
    dealt = store.write(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()), table)
    place, key = F.struct(*order), F.struct(F.lit(0).alias("_all"), *group)
    sums = [F.sum(column).alias(name) for name, column in totals.items()]
    sums += [F.max_by(column, F.when(F.col(column).isNotNull(), place)).alias(name) for name, column in last.items()]
    within = dealt.groupBy("_part", key.alias("_key")).agg(*sums)
    ends = within.groupBy("_part").agg(
        F.min("_key").alias("_first"), F.max("_key").alias("_last"), F.max_by(F.struct(*totals, *last), "_key").alias("_carried"))

    def following(before: Row | None, own: Row) -> Row:
        if before is None:
            return own
        added = [b if o is None else o if b is None else b + o for b, o in zip(before[:len(totals)], own[:len(totals)])]
        return Row(*own.__fields__)(*added, *[b if o is None else o for b, o in zip(before[len(totals):], own[len(totals):])])

    starts, carried, ended = [], None, None
    for part in sorted(ends.collect(), key=lambda r: r._part):  # one row for each partition
        before = carried if part._first == ended else None
        starts.append((part._part, part._first, before))
        carried = following(before if part._first == part._last else None, part._carried)
        ended = part._last
    schema = T.StructType([ends.schema["_part"], ends.schema["_first"], ends.schema["_carried"]])
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])
    known = rows.sparkSession.createDataFrame(starts, schema)

    so_far = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = lambda name: F.when(key.eqNullSafe(F.col("_first")), F.col("_carried")[name])
    found = [(F.coalesce(F.sum(column).over(so_far), F.lit(0)) + F.coalesce(before(name), F.lit(0))).alias(name)
             for name, column in totals.items()]
    found += [F.coalesce(F.last(column, ignorenulls=True).over(so_far), before(name)).alias(name) for name, column in last.items()]
    return dealt.join(known, "_part").select(*rows.columns, *found)
