"""How venues develop: checks around a change of menu, managers moving on, and yearly means as
they were known at each monthly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.numeric import exact_mean
from opsledger.functions.timeutil import next_month, utc_date
from opsledger.operators.chains import shortest_chains
from opsledger.operators.in_order import carry_forward
from opsledger.plans import cafes
from opsledger.sources.store import TableStore


def menu_update_checks(menus: DataFrame, sales: DataFrame, store: TableStore) -> DataFrame:
    """Each menu update with the venue's last daily check before its day and the first one after it.

    Days and updates of a venue are sorted together, and each update takes the last day seen: once
    forwards in time and once backwards. Updates come before the sales of their own day, which count for neither.
    """
    updates = menus.select("cafe_name", "updated_at").distinct()
    days = sales.filter("avg_check is not null").groupBy(F.col("name").alias("cafe_name"), "sales_date").agg(F.max("avg_check").alias("avg_check"))
    found = updates
    for side, direction in (("before", 1), ("after", -1)):
        day = lambda date: (F.unix_date(date) * direction).alias("day")
        events = updates.select("cafe_name", day(utc_date("updated_at")), F.lit(0).alias("is_sale"), "updated_at").unionByName(
            days.select("cafe_name", day(F.col("sales_date")), F.lit(1).alias("is_sale"),
                        F.struct("sales_date", "avg_check").alias("sale")), allowMissingColumns=True)
        events = events.withColumn("moment", F.coalesce(F.unix_micros("updated_at"), F.lit(0)))
        seen = carry_forward(events, ["cafe_name"], ["day", "is_sale", "moment"], store, f"days_{side}", last={"seen": "sale"})
        found = found.join(seen.filter("is_sale = 0").select(
            "cafe_name", "updated_at", F.col("seen.sales_date").alias(f"date_{side}"), F.col("seen.avg_check").alias(f"check_{side}")),
            ["cafe_name", "updated_at"])
    return found


def venue_manager_reach(reports: DataFrame, store: TableStore) -> DataFrame:
    """Venues that can be reached from each venue by managers who moved on, and in how few moves.

    A manager moves from one venue to another by reporting for it on a later day than at some time for the first.
    """
    spans = cafes.valid_reports(reports).groupBy("manager", "manager_phone", "cafe_name").agg(
        F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    later = spans.select("manager", "manager_phone", F.col("cafe_name").alias("end"), F.col("last").alias("until"))
    moves = spans.join(later, ["manager", "manager_phone"]).filter("first < until")
    chains = shortest_chains(moves.select(F.col("cafe_name").alias("start"), "end"), store, "reach")
    return chains.select(F.col("start").alias("from_venue"), F.col("end").alias("to_venue"), F.col("steps").alias("moves"))


def yearly_check_sums(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Sum and count of the daily checks of each venue and year, as known at each monthly refresh that changed them.

    A report changes the sums at the first refresh after it was loaded: it adds its check and takes
    away the one that it replaces. So each refresh costs what is new, and sums are never made anew.
    """
    known = cafes.counting_reports(reports).join(menus.select("cafe_name").distinct(), "cafe_name", "left_semi")
    latest = known.groupBy("cafe_name", "report_date", next_month(utc_date("loaded_at")).alias("refreshed_on")).agg(
        F.max_by("avg_check", "loaded_at").alias("avg_check"))
    before = F.lag("avg_check").over(Window.partitionBy("cafe_name", "report_date").orderBy("refreshed_on"))
    changes = latest.withColumn("_before", before).groupBy(
        F.col("cafe_name").alias("name"), F.year("report_date").alias("year"), "refreshed_on").agg(
        (F.sum(F.coalesce("avg_check", F.lit(0))) - F.sum(F.coalesce("_before", F.lit(0)))).alias("total"),
        (F.count("avg_check") - F.count("_before")).alias("checks"))
    so_far = Window.partitionBy("name", "year").orderBy("refreshed_on")
    return changes.select("name", "year", "refreshed_on", F.sum("total").over(so_far).alias("total"),
                          F.sum("checks").over(so_far).alias("checks"))


def yearly_check_refreshes(sums: DataFrame) -> DataFrame:
    """Every yearly mean that a refresh added or changed, with the one before."""
    order = Window.partitionBy("name", "year").orderBy("refreshed_on")
    figures = sums.withColumn("new_avg", F.round(exact_mean("total", "checks"), 2).cast("decimal(18,2)")).select(
        "refreshed_on", "name", "year", F.lag("new_avg").over(order).alias("old_avg"), "new_avg", F.row_number().over(order).alias("_nth"))
    return figures.filter((F.col("_nth") == 1) | ~F.col("new_avg").eqNullSafe(F.col("old_avg"))).drop("_nth")
