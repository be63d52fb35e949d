"""Cafe chain jobs. Each takes the session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.operators import quality
from opsledger.plans import cafe_geo, cafes, venue_history
from opsledger.sources.store import TableStore
from opsledger.sources.tables import Inputs


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore.new_run(spark, job)


def _venues(inp: Inputs) -> DataFrame:
    return cafes.venue_dimension(inp.cafe_reports, inp.cafe_menus)


def _sales(inp: Inputs) -> DataFrame:
    return cafes.daily_sales(inp.cafe_reports, _venues(inp))


def venue_dimension(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the venues table and quarantine report rows with an invalid type."""
    inp = Inputs(spark, root)
    store = _store(spark, "venue_dimension", store)
    quarantine = cafes.report_quarantine(inp.cafe_reports, inp.cafe_menus) \
        .filter(F.col("reason") == "invalid type")
    store.write(quarantine, "report_quarantine")
    return store.write(_venues(inp), "venues")


def manager_dimension(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Write the managers table and report phones shared by different names."""
    inp = Inputs(spark, root)
    store = _store(spark, "manager_dimension", store)
    managers = store.write(cafes.manager_dimension(inp.cafe_reports), "managers")
    store.write(cafes.shared_manager_phones(managers), "shared_phones")
    return managers


def manager_tenure_spans(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    inp = Inputs(spark, root)
    spans = cafes.tenure_spans(inp.cafe_reports, _venues(inp), cafes.manager_dimension(inp.cafe_reports))
    written = _store(spark, "manager_tenure_spans", store).write(spans, "work_dates")
    return written.select("venue_name", "manager_name", "manager_phone", "date_begin", "date_end")


def venue_daily_sales(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine negative checks and upsert daily checks into the sales table."""
    inp = Inputs(spark, root)
    store = _store(spark, "venue_daily_sales", store)
    negative = inp.cafe_reports.filter(F.col("type").isin(cafes.VENUE_TYPES) & (F.col("avg_check") < 0))
    store.write(negative.withColumn("reason", F.lit("negative check")), "report_quarantine")
    existing = store.read("sales") if store.exists("sales") else None
    merged = cafes.upsert_sales(existing, _sales(inp))
    return store.write(merged, "sales").select(*cafes.SALES_COLUMNS)


def top_venues_per_type(spark: SparkSession, root: str) -> DataFrame:
    """The three venues per type with the highest mean check, published as a view."""
    top = cafes.top_venues_per_type(_sales(Inputs(spark, root)))
    top.createOrReplaceTempView("top_venues_per_type")
    return top


def yearly_check_change(spark: SparkSession, root: str, store: TableStore | None = None,
                        exclude_year: int = 2023) -> DataFrame:
    """Year-over-year change of mean checks, stored as a snapshot table."""
    change = cafes.yearly_check_change(_sales(Inputs(spark, root)), exclude_year)
    return _store(spark, "yearly_check_change", store).write(change, "avg_check_pct_change")


def manager_turnover(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    spans = cafes.tenure_spans(inp.cafe_reports, _venues(inp), cafes.manager_dimension(inp.cafe_reports))
    return cafes.manager_turnover(spans)


def largest_pizza_menu(spark: SparkSession, root: str) -> DataFrame:
    return cafes.largest_pizza_menu(_venues(Inputs(spark, root)))


def priciest_pizza(spark: SparkSession, root: str) -> DataFrame:
    return cafes.priciest_pizza(_venues(Inputs(spark, root)))


def menu_items(spark: SparkSession, root: str) -> DataFrame:
    return cafes.menu_items(Inputs(spark, root).cafe_menus)


def closest_venue_pair(spark: SparkSession, root: str) -> DataFrame:
    return cafe_geo.closest_venue_pair(_venues(Inputs(spark, root)))


def venue_pairs_within_distance(spark: SparkSession, root: str, radius_m: float = 200.0) -> DataFrame:
    return cafe_geo.venue_pairs_within_distance(_venues(Inputs(spark, root)), radius_m)


def venue_districts(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cafe_geo.venue_districts(_venues(inp), inp.districts)


def district_venue_extremes(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cafe_geo.district_venue_extremes(_venues(inp), inp.districts)


def cafe_report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cafes.report_quarantine(inp.cafe_reports, inp.cafe_menus)


def report_snapshot_compare(spark: SparkSession, root: str) -> DataFrame:
    return cafes.report_snapshot_compare(Inputs(spark, root).cafe_reports)


def approx_venue_managers(spark: SparkSession, root: str) -> DataFrame:
    return cafes.approx_venue_managers(Inputs(spark, root).cafe_reports)


def menu_latest_upsert(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the menu feed into the menus table: per name, the latest updated_at wins."""
    store = _store(spark, "menu_latest_upsert", store)
    existing = store.read("menus") if store.exists("menus") else None
    return store.write(cafes.upsert_menus(existing, Inputs(spark, root).cafe_menus), "menus")


def cafe_model_load(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Whole load: venues, managers, work dates and daily sales, quarantine and key checks.

    Returns the sales rows. Ids are hashes of natural keys, so a rerun writes the same ids. The
    tables are written aside, and become current together if their keys hold.
    """
    inp = Inputs(spark, root)
    store = _store(spark, "cafe_model_load", store)
    reports, menus = inp.cafe_reports, inp.cafe_menus
    quarantine = cafes.report_quarantine(reports, menus) \
        .filter(F.col("reason").isin("invalid type", "negative check"))
    store.write(quarantine, "report_quarantine")
    load = store.load()
    venues = load.write(cafes.venue_dimension(reports, menus), "venues")
    managers = load.write(cafes.manager_dimension(reports), "managers")
    spans = load.write(cafes.tenure_spans(reports, venues, managers), "work_dates")
    sales = load.write(cafes.daily_sales(reports, venues), "sales")
    q = quality
    report = store.write(q.union_reports([
        q.unique_violations_many(venues, "venues", {"pk_venue_id": ["venue_id"]}, primary="pk_venue_id"),
        q.unique_violations_many(managers, "managers", {"pk_manager_id": ["manager_id"], "unique_phone": ["phone"]},
                                 primary="pk_manager_id"),
        q.unique_violations_many(spans, "work_dates", {"pk_venue_manager": ["venue_id", "manager_id"]}, primary="pk_venue_manager"),
        q.foreign_key_violations(spans, "work_dates", "fk_venue", ["venue_id"], venues, ["venue_id"]),
        q.foreign_key_violations(spans, "work_dates", "fk_manager", ["manager_id"], managers, ["manager_id"]),
        q.rule_counts(spans, "work_dates", {"end_after_begin": F.col("date_end") < F.col("date_begin")}),
        q.unique_violations_many(sales, "sales", {"pk_date_venue": ["sales_date", "venue_id"]}, primary="pk_date_venue"),
        q.foreign_key_violations(sales, "sales", "fk_venue", ["venue_id"], venues, ["venue_id"]),
        q.rule_counts(sales, "sales", {"check_nonnegative": F.col("avg_check") < 0}),
    ]), "key_checks")
    q.assert_no_violations(report, ["pk_venue_id", "pk_manager_id", "pk_venue_manager", "pk_date_venue",
                                    "fk_venue", "fk_manager", "check_nonnegative"])
    load.publish()
    return sales.select(*cafes.SALES_COLUMNS)


def venue_monthly_check_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean check per venue with a rolling three-month average."""
    return cafes.monthly_check_trend(_sales(Inputs(spark, root)))


def manager_stints(spark: SparkSession, root: str) -> DataFrame:
    """Separate stints of each manager at each venue (a return starts a new stint)."""
    inp = Inputs(spark, root)
    return cafes.manager_stints(inp.cafe_reports, _venues(inp))


def venue_manager_changes(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return cafes.venue_manager_changes(inp.cafe_reports, inp.cafe_menus)


def venue_peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    return cafes.venue_peer_comparison(_sales(Inputs(spark, root)), venue_districts(spark, root))


def menu_update_checks(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The last daily check before each menu update and the first one after it."""
    inp = Inputs(spark, root)
    return venue_history.menu_update_checks(inp.cafe_menus, _sales(inp), _store(spark, "menu_update_checks", store))


def venue_manager_reach(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Venues that can be reached from each venue by managers who moved on."""
    return venue_history.venue_manager_reach(Inputs(spark, root).cafe_reports, _store(spark, "venue_manager_reach", store))


def yearly_check_refreshes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every yearly mean check that a monthly refresh changed; stores the means as of the last one."""
    inp = Inputs(spark, root)
    store = _store(spark, "yearly_check_refreshes", store)
    sums = store.write(venue_history.yearly_check_sums(inp.cafe_reports, inp.cafe_menus), "yearly_check_sums")
    changes = store.write(venue_history.yearly_check_refreshes(sums), "yearly_check_changes")
    store.write(changes.groupBy("name", "year").agg(F.max_by("new_avg", "refreshed_on").alias("avg_check")), "yearly_checks")
    return changes
