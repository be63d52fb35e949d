"""Event-feed and small table jobs: nearest dividend, daily post counts, letter checksums and
the largest pronic number below a project's estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.functions.text import code_point_sum
from opsledger.functions.timeutil import utc_date, utc_timestamp
from opsledger.operators.in_order import carry_forward
from opsledger.sources.store import TableStore

EPOCH = dt.datetime(1970, 1, 1)


def nearest_event(events: DataFrame, key: str, time: str, as_of: dt.datetime,
                  all_keys: DataFrame | None = None) -> DataFrame:
    """Per key: the earliest time at or after `as_of`, else the latest before, else 1970-01-01.

    One aggregation with conditional min and max, combined map-side. Keys without rows are
    absent, as in the original report; pass `all_keys` (a table of keys) to list them too,
    with the 1970 sentinel.
    """
    now = utc_timestamp(as_of)
    t = F.col(time)
    picked = events.groupBy(key).agg(
        F.min(F.when(t >= now, t)).alias("_next"), F.max(F.when(t < now, t)).alias("_prev"))
    if all_keys is not None:
        picked = all_keys.select(key).distinct().join(picked, key, "left")
    return picked.select(key, F.coalesce("_next", "_prev", utc_timestamp(EPOCH)).alias(time))


def dividend_ledger(dividends: DataFrame, store: TableStore) -> DataFrame:
    """Every payment with what its client and all clients were paid up to and including its moment.

    Equal rows are one payment. Payments without a time come after all others, together. Totals run over one row
    per moment, so payments of the same moment share them.
    """
    payments = dividends.distinct()
    order = [F.col("dividend_time").isNull().alias("undated"), F.coalesce("dividend_time", utc_timestamp(EPOCH)).alias("moment")]
    paid = payments.groupBy("client_id", *order).agg(F.sum("amount").alias("paid"))
    clients = carry_forward(paid, ["client_id"], ["undated", "moment"], store, "client_payments", {"client_total": "paid"})
    moments = paid.groupBy("undated", "moment").agg(F.sum("paid").alias("paid"))
    running = carry_forward(moments, [], ["undated", "moment"], store, "payments", {"running_total": "paid"})
    return payments.select("*", *order).join(clients.drop("paid"), ["client_id", "undated", "moment"]) \
        .join(running.drop("paid"), ["undated", "moment"]).select(
            "client_id", "dividend_time", "amount", F.col("client_total").cast("decimal(38,2)"),
            F.col("running_total").cast("decimal(38,2)"))


def daily_running_count(posts: DataFrame, id_col: str = "post_id", time: str = "created_at") -> DataFrame:
    """Distinct posts per UTC day with a running total; NULL times form a last row.

    Posts are reduced to one row per day before the running sum, so the only unpartitioned
    window runs over one row per day.
    """
    daily = posts.groupBy(utc_date(time).alias("dt")).agg(F.count_distinct(id_col).alias("cnt"))
    return running_total(daily)


def running_total(daily: DataFrame) -> DataFrame:
    """Add running_cnt over days in order, the NULL day last (so it counts everything)."""
    w = Window.orderBy(F.asc_nulls_last("dt")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("dt", F.col("cnt").cast("bigint"),
                        F.sum("cnt").over(w).cast("bigint").alias("running_cnt"))


def letter_of_sum(total: Column) -> Column:
    """The letter with code (S - 1) rem 26 + 97 for a letter-value sum S (rem keeps S - 1's sign)."""
    return F.char(((total - F.lit(1)) % F.lit(26) + F.lit(97)).cast("bigint"))


def text_letter(text: Column) -> Column:
    """Checksum letter of one text: letter values (code point - 96) summed; "z" when empty/NULL.

    The sum of letter values is the code point total less 96 per character.
    """
    total = code_point_sum(text) - F.lit(96) * F.length(text).cast("bigint")
    return F.when(text.isNull() | (F.length(text) == 0), F.lit("z")).otherwise(letter_of_sum(total))


def letter_checksum(docs: DataFrame, group: str = "source", text: str = "text",
                    letters_only: bool = False) -> DataFrame:
    """One checksum letter per group from the letters of its documents (order irrelevant).

    Each document is reduced to its letter in the JVM; the group sums letter values with a
    map-side combined aggregate. Every character counts by default, as in the original
    functions; `letters_only=True` counts only the letters a to z, which keeps every
    result inside a to z.
    """
    source = F.regexp_replace(F.col(text), "[^a-z]", "") if letters_only else F.col(text)
    per_doc = docs.select(group, (F.ascii(text_letter(source)) - F.lit(96)).cast("bigint").alias("_v"))
    return per_doc.groupBy(group).agg(F.sum("_v").alias("_s")).select(
        group, letter_of_sum(F.col("_s")).alias("letter"))


def max_pronic_below(bound: Column) -> Column:
    """Largest k * (k + 1) strictly below `bound` for whole k >= 0; 0 when none or NULL.

    k is estimated from the square root and corrected by one step either way, which gives
    the value the upward stepping k = 0, 1, 2, ... stops at, in constant time per row.
    """
    b = bound.cast("bigint")
    guess = F.floor((F.sqrt(F.lit(4.0) * b + F.lit(1.0)) - F.lit(1.0)) / F.lit(2.0)).cast("bigint")
    k = F.when(guess * (guess + 1) >= b, guess - 1).otherwise(guess)
    k = F.when((k + 1) * (k + 2) < b, k + 1).otherwise(k)
    return F.when(b.isNull() | (b <= 2), F.lit(0).cast("bigint")).otherwise(k * (k + 1))


def project_max_pronic(projects: DataFrame) -> DataFrame:
    return projects.select(F.col("id").alias("project_id"), "estimated_time",
                           max_pronic_below(F.col("estimated_time")).alias("max_value"))
