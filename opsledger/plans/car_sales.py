"""Car dealer: normalise the raw sales export into buyers, origins, colours, cars and
purchases, and report on them.

The export has one row per sale with the car as "Brand Model, colour" and the buyer's full
name. The model keeps the rules of the original load:

* A buyer is a (name, surname, phone) triple, name and surname being the first two
  space-separated fields of the trimmed full name. Only triples found on exactly one row
  become buyers, so repeat buyers are dropped along with their purchases.
* A car's brand is the text before the first space; its model runs from that space
  (kept) to the first comma. Rows without a comma cannot be cut and are rejected.
* A colour is everything after the first comma (normally starting with a space).
* A sale becomes a purchase only when its car exists (comma present, and some sale of the
  brand and model states an origin), and its buyer exists with `name || ' ' || surname` equal to the untrimmed full name and the
  same phone.

Ids are stable hashes of natural keys (see `opsledger.functions.keys`), so every table can
be built from the raw rows independently and still agree with the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.keys import stable_long_id
from opsledger.functions.numeric import exact_mean, exact_sum, share_rounded
from opsledger.operators import quality


def _comma() -> Column:
    return F.instr(F.col("auto"), ",")


def parse_sales(raw: DataFrame, trim: bool = False) -> DataFrame:
    """The raw rows with the text fields every table is cut from.

    By default the model keeps its leading space and the colour the space after the comma,
    as the original load cut them; `trim=True` strips both.
    """
    trimmed = F.trim(F.col("person"))
    model = F.when(_comma() > 0, F.expr("substring(auto, instr(auto, ' '), instr(auto, ',') - instr(auto, ' '))"))
    color = F.expr("substr(auto, instr(auto, ',') + 1)")
    if trim:
        model, color = F.trim(model), F.trim(color)
    return raw.select(
        "*",
        (_comma() > 0).alias("has_comma"),
        F.split_part(F.col("auto"), F.lit(" "), F.lit(1)).alias("brand"),
        model.alias("model"),
        color.alias("color"),
        F.split_part(trimmed, F.lit(" "), F.lit(1)).alias("name"),
        F.split_part(trimmed, F.lit(" "), F.lit(2)).alias("surname"),
    )


def _buyer_key() -> list[str]:
    return ["name", "surname", "phone"]


def unique_buyer_rows(parsed: DataFrame) -> DataFrame:
    """For each buyer triple found on exactly one raw row, that row.

    The count and the carried row are combined map-side, so a buyer repeated on a third of
    all rows never gathers in one task.
    """
    others = [c for c in parsed.columns if c not in _buyer_key()]
    grouped = parsed.groupBy(*_buyer_key()).agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*others)).alias("_row"))
    return grouped.filter("_rows = 1").select(*_buyer_key(), *[F.col("_row")[c].alias(c) for c in others])


def buyer_dimension(parsed: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Buyer triples. By default only triples on exactly one row (repeat buyers are dropped,
    as the original load did); `keep_repeats=True` keeps one row per distinct triple."""
    if keep_repeats:
        rows = parsed.select(*_buyer_key()).distinct()
    else:
        rows = unique_buyer_rows(parsed)
    return rows.select(stable_long_id(*_buyer_key()).alias("buyer_id"), *_buyer_key())


def origin_dimension(parsed: DataFrame) -> DataFrame:
    origins = parsed.select(F.col("brand_origin").alias("origin")).distinct()
    return origins.select(stable_long_id("origin").alias("origin_id"), "origin")


def color_dimension(parsed: DataFrame) -> DataFrame:
    colors = parsed.select("color").distinct()
    return colors.select(stable_long_id("color").alias("color_id"), "color")


def _has_car(parsed: DataFrame) -> Column:
    return F.col("has_comma") & F.col("brand_origin").isNotNull()


def car_rows(parsed: DataFrame) -> DataFrame:
    """Distinct (brand, model, consumption, origin) of the rows that describe a car."""
    return parsed.filter(_has_car(parsed)).select(
        "brand", "model", "gasoline_consumption", F.col("brand_origin").alias("origin")).distinct()


def car_dimension(parsed: DataFrame) -> DataFrame:
    return car_rows(parsed).select(
        stable_long_id("brand", "model").alias("car_id"), "brand", "model", "gasoline_consumption",
        stable_long_id("origin").alias("origin_id"))


def car_rejects(parsed: DataFrame) -> DataFrame:
    """Rows whose car description has no comma, so no model can be cut."""
    return parsed.filter(~F.col("has_comma")).select("id", "auto")


def repeated_cars(cars: DataFrame) -> DataFrame:
    """(brand, model) pairs that would get more than one car row."""
    return cars.groupBy("brand", "model").count().filter("count > 1")


def assert_unique_cars(cars: DataFrame) -> None:
    rows = repeated_cars(cars).limit(5).collect()
    if rows:
        pairs = ", ".join(f"{r.brand}{r.model}" for r in rows)
        raise ValueError(f"brand and model must identify one car; repeated: {pairs}")


def resolved_purchases(parsed: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Every raw row that becomes a purchase, with its ids and the values they stand for.

    The origin is the car's: a sale that lacks it takes it from other sales of the same brand and model. With `keep_repeats=True` every sale of a repeat buyer is kept (see `buyer_dimension`).
    """
    rows = parsed if keep_repeats else unique_buyer_rows(parsed)
    display = F.concat(F.col("name"), F.lit(" "), F.col("surname"))
    cars = parsed.filter(_has_car(parsed)).groupBy("brand", "model").agg(F.min("brand_origin").alias("origin"))
    matched = rows.filter(F.col("has_comma") & (F.col("person") == display)).join(cars, ["brand", "model"])
    return matched.select(
        F.col("id").alias("purchase_id"),
        stable_long_id("brand", "model").alias("car_id"),
        stable_long_id("name", "surname", "phone").alias("buyer_id"),
        stable_long_id("color").alias("color_id"),
        "date",
        F.round(F.col("price"), 2).cast("decimal(9,2)").alias("price"),
        "discount", "brand", "model", "color", "name", "surname", "phone", "origin")


PURCHASE_COLUMNS = ["purchase_id", "car_id", "buyer_id", "color_id", "date", "price", "discount"]
RESOLVED_COLUMNS = ["purchase_id", "brand", "model", "color", "name", "surname", "phone", "origin",
                    "date", "price", "discount"]


def purchase_fact(parsed: DataFrame) -> DataFrame:
    return resolved_purchases(parsed).select(*PURCHASE_COLUMNS)


def unmatched_sales(parsed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Raw rows that never become purchases, with the first reason that applies."""
    lost = parsed.join(purchases.select(F.col("purchase_id").alias("id")), "id", "left_anti")
    reason = (F.when(~F.col("has_comma"), "no comma")
              .when(F.col("brand_origin").isNull(), "no origin")
              .otherwise("no buyer"))
    return lost.select("id", reason.alias("reason"))


def model_key_checks(buyers: DataFrame, origins: DataFrame, colors: DataFrame, cars: DataFrame,
                     purchases: DataFrame) -> DataFrame:
    """Primary, unique, foreign-key and length rules of the five tables."""
    q = quality
    checks = [
        q.unique_violations_many(buyers, "buyers", {
            "pk_buyer_id": ["buyer_id"], "unique_phone": ["phone"],
            "unique_name_surname_phone": ["name", "surname", "phone"]}, primary="pk_buyer_id"),
        q.rule_counts(buyers, "buyers", {
            "name_length_20": F.length("name") > 20, "surname_length_40": F.length("surname") > 40,
            "phone_length_40": F.length("phone") > 40}),
        q.unique_violations_many(origins, "origin", {"pk_origin_id": ["origin_id"], "unique_origin": ["origin"]},
                                 primary="pk_origin_id"),
        q.rule_counts(origins, "origin", {"origin_length_40": F.length("origin") > 40}),
        q.unique_violations_many(colors, "colors", {"pk_color_id": ["color_id"], "unique_color": ["color"]},
                                 primary="pk_color_id"),
        q.rule_counts(colors, "colors", {"color_length_20": F.length("color") > 20}),
        q.unique_violations_many(cars, "cars", {"pk_car_id": ["car_id"], "unique_brand_model": ["brand", "model"]},
                                 primary="pk_car_id"),
        q.foreign_key_violations(cars, "cars", "fk_origin", ["origin_id"], origins, ["origin_id"]),
        q.rule_counts(cars, "cars", {"brand_length_20": F.length("brand") > 20,
                                     "model_length_20": F.length("model") > 20}),
        q.unique_violations_many(purchases, "purchases", {
            "pk_purchase_id": ["purchase_id"],
            "unique_car_buyer_date_color": ["car_id", "buyer_id", "date", "color_id"]}, primary="pk_purchase_id"),
        q.foreign_key_violations(purchases, "purchases", "fk_car", ["car_id"], cars, ["car_id"]),
        q.foreign_key_violations(purchases, "purchases", "fk_buyer", ["buyer_id"], buyers, ["buyer_id"]),
        q.foreign_key_violations(purchases, "purchases", "fk_color", ["color_id"], colors, ["color_id"]),
    ]
    return q.union_reports(checks)


# Surrogate-key collisions would silently merge rows, so they stop the load; the other rules
# describe the data and are reported.
BLOCKING_RULES = ["pk_buyer_id", "pk_origin_id", "pk_color_id", "pk_car_id", "pk_purchase_id",
                  "unique_brand_model", "fk_car", "fk_buyer", "fk_color", "fk_origin"]


# Reports -------------------------------------------------------------------------------


def consumption_completeness(raw: DataFrame, missing: bool = False) -> DataFrame:
    """Share of raw rows stating a fuel consumption, as the original report computed it
    despite its title; `missing=True` gives the share of rows lacking it instead."""
    rows = F.count(F.lit(1))
    part = (rows - F.count("gasoline_consumption")) if missing else F.count("gasoline_consumption")
    return raw.agg(share_rounded(part, rows).cast("decimal(3,2)").alias("share"))


def _mean_price() -> Column:
    return F.round(exact_mean(exact_sum("price"), F.count("price")), 2).cast("decimal(11,2)")


def brand_year_price(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy("brand", F.year("date").alias("year"))
            .agg(_mean_price().alias("avg_price")))


def monthly_price(purchases: DataFrame, year: int = 2022) -> DataFrame:
    in_year = purchases.filter((F.col("date") >= F.lit(dt.date(year, 1, 1)))
                               & (F.col("date") < F.lit(dt.date(year + 1, 1, 1))))
    return (in_year.groupBy(F.month("date").alias("month"))
            .agg(_mean_price().alias("avg_price"))
            .select("month", F.lit(year).alias("year"), "avg_price"))


def buyer_car_lists(purchases: DataFrame, by_id: bool = False) -> DataFrame:
    """Comma-joined "brand model" entries per buyer display name (namesakes merged, as the
    original report grouped them); `by_id=True` keeps one row per buyer instead."""
    named = purchases.select("buyer_id", F.concat(F.col("name"), F.lit(" "), F.col("surname")).alias("person"),
                             F.concat(F.col("brand"), F.lit(" "), F.col("model")).alias("car"))
    group = ["buyer_id", "person"] if by_id else ["person"]
    lists = named.groupBy(*group).agg(F.expr("listagg(car, ',') WITHIN GROUP (ORDER BY car)").alias("cars"))
    return lists.select(*group, "cars")


def origin_list_price_range(purchases: DataFrame) -> DataFrame:
    """Highest and lowest list price (before discount) per origin; a 100% discount fails."""
    list_price = F.when(F.col("discount") == 0, F.col("price")).when(
        F.col("discount") == 100, F.raise_error("a discount of 100 percent leaves no list price")).otherwise(
        F.col("price") * F.lit(100) / (F.lit(100) - F.col("discount")))
    return purchases.groupBy("origin").agg(
        F.round(F.max(list_price), 2).cast("decimal(20,2)").alias("max_price"),
        F.round(F.min(list_price), 2).cast("decimal(20,2)").alias("min_price"))


def phone_prefix_buyers(buyers: DataFrame, prefix: str = "+1") -> DataFrame:
    return buyers.agg(F.count_if(F.col("phone").startswith(prefix)).cast("bigint").alias("buyers"))


def customer_purchase_history(raw: DataFrame) -> DataFrame:
    """Purchases, money spent and first and last purchase of each customer.

    Every sale counts, whatever its description. A customer is a name, without surplus spaces, and the
    digits of a phone.
    """
    name = F.regexp_replace(F.btrim("person", F.lit(" ")), " +", " ")
    sales = raw.select(name.alias("name"), F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
                       F.round("price", 2).alias("paid"), "date")
    return sales.groupBy("name", "phone").agg(
        F.count("*").alias("purchases"), F.sum("paid").cast("decimal(38,2)").alias("total_paid"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
