"""Cafe chain: venues, managers, work spans and daily sales from the report and menu feeds,
and the reports on them.

Report rows are valid when their type is exactly one of the four venue kinds; other rows
are quarantined. A venue is a distinct (name, point, type) of valid rows whose name has a
menu; its menu is the latest one sent for that name. Daily sales keep, per venue and day,
the check of the latest-loaded row, so restatements replace earlier values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.jsonmaps import json_number, member, object_entries
from opsledger.functions.keys import stable_uuid
from opsledger.functions.numeric import exact_mean, exact_sum
from opsledger.operators import quality
from opsledger.operators.compare import compare_tables
from opsledger.operators.ranking import extremes_with_ties, top_n_per_group
from opsledger.operators.rows import first_per_key, latest_per_key

# The venue kinds the model accepts, in their declared order.
VENUE_TYPES = ["coffee_shop", "restaurant", "bar", "pizzeria"]

# The menu section that lists pizzas.
PIZZA_SECTION = "Пицца"


def _valid_type() -> Column:
    return F.col("type").isin(VENUE_TYPES)


def _check_ok() -> Column:
    return F.col("avg_check").isNull() | (F.col("avg_check") >= 0)


def valid_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(_valid_type())


def latest_menus(menus: DataFrame) -> DataFrame:
    """One menu per venue name: the one with the latest updated_at."""
    return latest_per_key(menus.select("cafe_name", "menu", "updated_at"), ["cafe_name"], "updated_at")


def upsert_menus(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge a menu load into the menus table: per name the latest updated_at wins, so the
    result depends only on the rows seen, not on their order or batching."""
    rows = incoming.select("cafe_name", "menu", "updated_at")
    return latest_menus(rows if existing is None else existing.unionByName(rows))


def report_quarantine(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Report rows the load refuses, each with the first rule it breaks."""
    names = latest_menus(menus).select("cafe_name", F.lit(True).alias("_has_menu"))
    tagged = reports.join(names, "cafe_name", "left")
    reason = quality.first_failed_rule([
        ("invalid type", ~_valid_type()),
        ("negative check", F.col("avg_check") < 0),
        ("no menu", F.col("_has_menu").isNull()),
    ])
    return (tagged.select("cafe_name", "report_date", "loaded_at", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def venue_dimension(reports: DataFrame, menus: DataFrame) -> DataFrame:
    points = valid_reports(reports).select(
        F.col("cafe_name").alias("name"), F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"), "type").distinct()
    menu = latest_menus(menus).select(F.col("cafe_name").alias("name"), "menu")
    venues = points.join(menu, "name")
    return venues.select(stable_uuid("name", "lon", "lat", "type").alias("venue_id"),
                         "name", "lon", "lat", "type", "menu")


def manager_dimension(reports: DataFrame) -> DataFrame:
    pairs = valid_reports(reports).select(F.col("manager").alias("name"),
                                          F.col("manager_phone").alias("phone")).distinct()
    return pairs.select(stable_uuid("name", "phone").alias("manager_id"), "name", "phone")


def shared_manager_phones(managers: DataFrame) -> DataFrame:
    """Phones that more than one manager name uses (phones are meant to be unique)."""
    return (managers.groupBy("phone").agg(F.count_distinct("name").alias("names"))
            .filter("names > 1"))


def tenure_spans(reports: DataFrame, venues: DataFrame, managers: DataFrame) -> DataFrame:
    """First and last report date of each manager row at each venue.

    Rows are reduced to one span per (name, manager name) before any join; a row reaches
    every venue of its name and every manager row of its manager name.
    """
    spans = valid_reports(reports).groupBy("cafe_name", "manager").agg(
        F.min("report_date").alias("date_begin"), F.max("report_date").alias("date_end"))
    v = venues.select("venue_id", F.col("name").alias("cafe_name"))
    m = managers.select("manager_id", F.col("name").alias("manager"), "phone")
    return (spans.join(v, "cafe_name").join(m, "manager")
            .select("venue_id", "manager_id", F.col("cafe_name").alias("venue_name"),
                    F.col("manager").alias("manager_name"), F.col("phone").alias("manager_phone"),
                    "date_begin", "date_end"))


def counting_reports(reports: DataFrame) -> DataFrame:
    """Rows that feed daily sales: valid type and a check that is NULL or not negative."""
    return valid_reports(reports).filter(_check_ok())


def latest_daily_checks(rows: DataFrame) -> DataFrame:
    """Per (cafe_name, report_date), the check and load time of the latest-loaded row."""
    return latest_per_key(rows.select("cafe_name", "report_date", "avg_check", "loaded_at"),
                          ["cafe_name", "report_date"], "loaded_at")


def daily_sales(reports: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per (venue, day): the check of the latest-loaded counting row.

    Rows are reduced per name and day first, then matched to venues, so the join sees one
    row per venue-day whatever the skew of the feed.
    """
    latest = latest_daily_checks(counting_reports(reports))
    v = venues.select("venue_id", F.col("name").alias("cafe_name"), "type")
    return latest.join(v, "cafe_name").select(
        "venue_id", F.col("cafe_name").alias("name"), "type",
        F.col("report_date").alias("sales_date"), "avg_check", "loaded_at")


SALES_COLUMNS = ["name", "type", "sales_date", "avg_check"]


def upsert_sales(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new daily rows into a sales table; per (venue, day) the latest load wins."""
    rows = incoming if existing is None else existing.unionByName(incoming)
    return latest_per_key(rows, ["venue_id", "sales_date"], "loaded_at")


def _venue_means(sales: DataFrame, group: list[str]) -> DataFrame:
    return sales.groupBy(*group).agg(
        exact_mean(exact_sum("avg_check"), F.count("avg_check")).alias("mean"))


def top_venues_per_type(sales: DataFrame, n: int = 3) -> DataFrame:
    """The n venues of each type with the highest mean daily check.

    Ranked on the unrounded mean, highest first; a venue with only NULL checks ranks first.
    """
    means = _venue_means(sales, ["name", "type"])
    top = top_n_per_group(means, ["type"], [F.desc_nulls_first("mean"), F.asc("name")], n)
    return top.select("name", "type", F.round("mean", 2).cast("decimal(18,2)").alias("avg_check"))


def yearly_check_change(sales: DataFrame, exclude_year: int | None = 2023) -> DataFrame:
    """Year-over-year percent change of each venue's mean check (on the rounded means).

    The previous year is the nearest earlier year present, so gaps and the excluded year
    are skipped. A zero previous mean fails the job.
    """
    kept = sales
    if exclude_year is not None:
        kept = sales.filter((F.col("sales_date") < F.lit(dt.date(exclude_year, 1, 1)))
                            | (F.col("sales_date") >= F.lit(dt.date(exclude_year + 1, 1, 1))))
    yearly = kept.groupBy(F.year("sales_date").alias("year_sales"), "name", "type").agg(
        F.round(exact_mean(exact_sum("avg_check"), F.count("avg_check")), 2)
        .cast("decimal(18,2)").alias("year_avg"))
    prev = F.lag("year_avg").over(Window.partitionBy("name", "type").orderBy("year_sales"))
    with_prev = yearly.withColumn("prev_year", prev)
    change = F.when(F.col("prev_year") == 0, F.raise_error("a venue's mean check was zero in the year before")) \
        .otherwise(F.col("year_avg") / F.col("prev_year"))
    pct = F.round((change - F.lit(1)) * F.lit(100), 2)
    return with_prev.select("year_sales", "name", "type", "year_avg", "prev_year",
                            pct.cast("decimal(18,2)").alias("pct_change"))


def manager_turnover(spans: DataFrame, n: int = 3) -> DataFrame:
    """The n venue names with the most distinct manager rows over the whole period."""
    counts = spans.groupBy(F.col("venue_name").alias("name")).agg(
        F.count_distinct("manager_name", "manager_phone").alias("cnt"))
    return counts.orderBy(F.desc("cnt"), F.asc("name")).limit(n)


# Menus ---------------------------------------------------------------------------------


def menu_sections(menu: Column) -> Column:
    """array<struct<key: section, value: section JSON>> of a menu, last repeated key winning."""
    return object_entries(menu)


def section_items(menu: Column, section: str) -> Column:
    """array<struct<key: item, value: price JSON>> of one section (NULL if absent or null)."""
    body = member(menu_sections(menu), section)["value"]
    return object_entries(body)


def largest_pizza_menu(venues: DataFrame) -> DataFrame:
    """Venues whose pizza section lists the most distinct items; all ties kept.

    A venue takes part when its menu has the pizza section with a non-null value; the
    venue's own type is not checked.
    """
    body = member(menu_sections(F.col("menu")), PIZZA_SECTION)["value"]
    counted = venues.select("name", body.alias("_body")).filter(F.col("_body").isNotNull()) \
        .select("name", F.coalesce(F.size(object_entries(F.col("_body"))), F.lit(0))
                .cast("bigint").alias("cnt"))
    return extremes_with_ties(counted, "cnt", which="max")


def priciest_pizza(venues: DataFrame) -> DataFrame:
    """The dearest pizza of each venue with a non-empty pizza section (price rounded to int)."""
    items = section_items(F.col("menu"), PIZZA_SECTION)
    priced = F.transform(items, lambda e: F.struct(
        F.round(json_number(e["value"], "decimal(18,4)"), 0).cast("int").alias("price"),
        e["key"].alias("pizza")))
    with_items = venues.select("name", priced.alias("_items")).filter(F.size("_items") > 0)
    # array_max over (price, pizza) structs picks the highest price, ties by item name.
    top = F.array_max("_items")
    return with_items.select(F.col("name").alias("restaurant"), F.lit(PIZZA_SECTION).alias("type"),
                             top["pizza"].alias("pizza"), top["price"].alias("price"))


def menu_items(menus: DataFrame) -> DataFrame:
    """One row per (venue name, section, item) of each name's latest menu, with its price."""
    latest = latest_menus(menus)
    sections = latest.select("cafe_name", F.explode(menu_sections(F.col("menu"))).alias("s"))
    items = sections.select("cafe_name", F.col("s.key").alias("section"),
                            F.explode(object_entries(F.col("s.value"))).alias("i"))
    return items.select("cafe_name", "section", F.col("i.key").alias("item"),
                        json_number(F.col("i.value"), "decimal(12,2)").alias("price"))


# Snapshot comparison ---------------------------------------------------------------------


def report_snapshot_compare(reports: DataFrame) -> DataFrame:
    """Compare each venue's last daily report with its first, column by column.

    First and last are the rows of the earliest and latest report_date, the latest load
    winning within a day; both are picked with map-side combined aggregates.
    """
    rows = counting_reports(reports).select("cafe_name", "report_date", "loaded_at", "avg_check", "manager")
    last = latest_per_key(rows, ["cafe_name"], ["report_date", "loaded_at"])
    first = first_per_key(rows, ["cafe_name"], [F.col("report_date"), -F.unix_micros("loaded_at")])
    return compare_tables(last, first, ["cafe_name"], ["avg_check", "manager", "report_date", "loaded_at"])


# Approximate counts ------------------------------------------------------------------------


def approx_venue_managers(reports: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct (manager, phone) pairs per venue name (theta sketches, exact for small counts)."""
    pair = F.to_json(F.struct(F.col("manager").alias("m"), F.col("manager_phone").alias("p")))
    return valid_reports(reports).groupBy("cafe_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(pair, lg_k)).cast("bigint").alias("managers"))


# Trends and stints ---------------------------------------------------------------------------


def monthly_check_trend(sales: DataFrame) -> DataFrame:
    """Per venue and calendar month: mean daily check, reporting days, and the mean of the
    monthly means over the three calendar months ending with this one.

    Sales are reduced to one row per venue and month before the window, so each window
    partition holds at most one row per month of the venue's history.
    """
    monthly = sales.groupBy("name", "type", F.trunc("sales_date", "month").alias("month_start")).agg(
        exact_mean(exact_sum("avg_check"), F.count("avg_check")).alias("_mean"),
        F.count(F.lit(1)).alias("days"))
    index = F.year("month_start") * 12 + F.month("month_start")
    last_three = Window.partitionBy("name", "type").orderBy(index).rangeBetween(-2, 0)
    rolling = F.sum("_mean").over(last_three) / F.count("_mean").over(last_three)
    return monthly.select(
        "name", "type", "month_start", F.round("_mean", 2).cast("decimal(18,2)").alias("avg_check"),
        F.col("days").cast("bigint"), F.round(rolling, 2).cast("decimal(18,2)").alias("rolling_3m_avg"))


def manager_stints(reports: DataFrame, venues: DataFrame) -> DataFrame:
    """Unbroken runs of report days of one manager at one venue.

    Each venue day takes the manager of its latest-loaded valid row. A stint ends when
    another manager reports for the venue, so a manager who leaves and returns gets two
    stints (tenure spans merge them). Days are reduced per venue first, so a window
    partition holds at most one row per calendar day of the venue's history.
    """
    daily = latest_per_key(
        valid_reports(reports).select("cafe_name", "report_date", "manager", "manager_phone", "loaded_at"),
        ["cafe_name", "report_date"], "loaded_at")
    daily = daily.join(venues.select(F.col("name").alias("cafe_name")).distinct(), "cafe_name", "left_semi")
    by_day = Window.partitionBy("cafe_name").orderBy("report_date")
    who = F.struct("manager", "manager_phone")
    changed = F.coalesce(F.lag(who).over(by_day) != who, F.lit(True)).cast("int")
    runs = daily.withColumn("_new", changed).withColumn(
        "_stint", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("cafe_name", "_stint", "manager", "manager_phone").agg(
        F.min("report_date").alias("date_begin"), F.max("report_date").alias("date_end"),
        F.count(F.lit(1)).alias("report_days")).select(
        F.col("cafe_name").alias("venue_name"), F.col("manager").alias("manager_name"), "manager_phone",
        "date_begin", "date_end", F.col("report_days").cast("bigint"))


def venue_manager_changes(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Per venue name and year, the report days whose manager differs from that of the report day before."""
    rows = valid_reports(reports).select("cafe_name", "report_date", "loaded_at", F.struct("manager", "manager_phone").alias("manager"))
    daily = latest_per_key(rows, ["cafe_name", "report_date"], "loaded_at").join(menus.select("cafe_name").distinct(), "cafe_name", "left_semi")
    before = F.lag("manager").over(Window.partitionBy("cafe_name").orderBy("report_date"))
    changed = before.isNotNull() & ~before.eqNullSafe(F.col("manager"))
    days = daily.select(F.col("cafe_name").alias("name"), F.year("report_date").alias("year"), changed.alias("changed"))
    return days.groupBy("name", "year").agg(F.count_if("changed").alias("changes"))


def venue_peer_comparison(sales: DataFrame, located: DataFrame) -> DataFrame:
    """Each venue's mean check beside the mean of the other venues of its type and district.

    `located` has name, type and district_name. Sums per group, less the venue itself, give the peers'
    mean, so venues are never paired.
    """
    money = "decimal(18,2)"
    means = _venue_means(sales, ["name", "type"]).select("name", "type", F.round("mean", 2).cast(money).alias("avg_check"))
    venues = located.filter("district_name is not null").select("name", "type", "district_name").distinct() \
        .join(means.filter("avg_check is not null"), ["name", "type"])
    groups = venues.groupBy("type", "district_name").agg(exact_sum("avg_check").alias("_sum"), (F.count("*") - 1).alias("peers"))
    joined = venues.join(groups, ["type", "district_name"]).withColumn(
        "peer_avg", F.round(exact_mean(F.col("_sum") - F.col("avg_check"), "peers"), 2).cast(money))
    difference = F.when(F.col("peer_avg") != 0, (F.col("avg_check") - F.col("peer_avg")) * 100 / F.col("peer_avg"))
    return joined.select("name", "type", "district_name", "avg_check", "peers", "peer_avg",
                         F.round(difference, 2).cast(money).alias("pct_diff"))
