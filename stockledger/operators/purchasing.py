"""Purchase orders: promised dates, the replenishment calendar and supplier performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions import dates
from stockledger.functions.dates import MAX_LEAD_DAYS, days_between
from stockledger.functions.numbers import (
    non_negative,
    null_to_zero,
    fraction_where,
    truncating_divide,
)
from stockledger.operators.ledger import placed_orders
from stockledger.operators.lookups import attach_supplier, join_lookup
from stockledger.operators.series import explode_days, explode_month_ends
from stockledger.period import Period
from stockledger.schemas import POSITION_KEYS

ORDERS_PER_PERIOD = 12

# The last planned order is due this many days before the period ends.
CALENDAR_MARGIN_DAYS = 5


def promise_date(
    purchase_orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Compare each order's promised date with the standard promised date of its SKU's main supplier."""
    orders = purchase_orders.select(
        "po_id", "sku_id", "order_date", "promised_date"
    ).distinct()
    with_supplier = join_lookup(
        orders, products.select("sku_id", "supplier_id"), "sku_id", strict
    )
    standard_date = dates.promise_date("order_date", F.col("promised_lead_time_days"))
    return attach_supplier(with_supplier, suppliers, strict).select(
        "po_id",
        F.col("supplier_id").alias("main_supplier_id"),
        "reliability_score",
        "promised_lead_time_days",
        standard_date.alias("standard_promised_date"),
        days_between(standard_date, "promised_date").alias("extra_days"),
    )


def replenishment_calendar(
    products: DataFrame,
    suppliers: DataFrame,
    period: Period,
    n_orders: int = ORDERS_PER_PERIOD,
) -> DataFrame:
    """Generate evenly spaced order and promised dates per SKU. Both are null if the lead time is missing or invalid."""
    if n_orders < 1:
        raise ValueError("a calendar needs at least one order")
    lead_days = F.col("promised_lead_time_days")
    horizon = non_negative(period.n_days - 1 - CALENDAR_MARGIN_DAYS - lead_days)
    offset = truncating_divide(F.col("slot") * horizon, max(n_orders - 1, 1)).cast(
        "int"
    )
    order_date = F.when(
        lead_days.between(0, MAX_LEAD_DAYS), F.date_add(F.lit(period.start), offset)
    )
    return (
        attach_supplier(products.select("sku_id", "supplier_id"), suppliers)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(n_orders - 1))))
        .select(
            "sku_id",
            "slot",
            "supplier_id",
            order_date.alias("order_date"),
            dates.promise_date(order_date, lead_days).alias("promised_date"),
        )
    )


def classify_receipts(purchase_orders: DataFrame) -> DataFrame:
    """Flag whether each received order was on time and in full. A flag is null if its inputs are missing or invalid."""
    received = (
        purchase_orders.filter(F.col("received_date").isNotNull())
        .select(
            "po_id",
            "supplier_id",
            "promised_date",
            "received_date",
            "ordered_qty",
            "received_qty",
        )
        .distinct()
    )
    delay = days_between("promised_date", "received_date")
    has_valid_quantities = (F.col("ordered_qty") > 0) & (F.col("received_qty") >= 0)
    short_qty = F.when(
        has_valid_quantities, non_negative(F.col("ordered_qty") - F.col("received_qty"))
    )
    return received.select(
        "po_id",
        "supplier_id",
        "received_date",
        delay.alias("delay_days"),
        (delay <= 0).alias("on_time"),
        (short_qty == 0).alias("in_full"),
        short_qty.alias("short_qty"),
        F.try_divide(short_qty, "ordered_qty").alias("shortage_pct"),
    )


def _classified_receipts(purchase_orders: DataFrame) -> DataFrame:
    return classify_receipts(purchase_orders).dropna(
        subset=["supplier_id", "on_time", "in_full"]
    )


def otif_rates(on_time: Column, in_full: Column) -> list[Column]:
    """Return aggregate expressions for the on-time, in-full and on-time-in-full (OTIF) rates."""
    return [
        fraction_where(on_time).alias("on_time_rate"),
        fraction_where(in_full).alias("in_full_rate"),
        fraction_where(on_time & in_full).alias("otif_rate"),
    ]


def supplier_otif(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return on-time, in-full and OTIF rates and declared reliability for every supplier in the master table."""
    rates = (
        _classified_receipts(purchase_orders)
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_received"),
            *otif_rates(F.col("on_time"), F.col("in_full")),
        )
    )
    reliability = suppliers.select("supplier_id", "reliability_score")
    return reliability.join(rates, "supplier_id", "left").fillna(0, ["n_received"])


def supplier_otif_trend(purchase_orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute rolling OTIF rates per supplier and receipt date, for the trailing window and the preceding one."""
    daily = (
        _classified_receipts(purchase_orders)
        .groupBy("supplier_id", "received_date")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("on_time") & F.col("in_full")).alias("n_good"),
        )
        .withColumn("day_no", F.unix_date("received_date"))
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("day_no")
    frames = {
        "recent": supplier_window.rangeBetween(1 - window_days, 0),
        "earlier": supplier_window.rangeBetween(1 - 2 * window_days, -window_days),
    }
    totals = daily.withColumns(
        {
            f"{count}_{name}": null_to_zero(F.sum(count).over(frames[name]))
            for name in frames
            for count in ("n", "n_good")
        }
    )
    rates = totals.withColumns(
        {f"otif_{name}": F.try_divide(f"n_good_{name}", f"n_{name}") for name in frames}
    )
    return rates.select(
        "supplier_id",
        "received_date",
        "n_recent",
        "otif_recent",
        "n_earlier",
        "otif_earlier",
    )


def lead_times(purchase_orders: DataFrame, *keys: str) -> DataFrame:
    """Return the keys and ``lead_days`` of each distinct order received on or after its order date."""
    lead_days = days_between("order_date", "received_date")
    return (
        purchase_orders.filter(lead_days >= 0)
        .select("po_id", *keys, lead_days.alias("lead_days"))
        .distinct()
    )


def supplier_lead_time(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the promised and the min, mean and max actual lead times for every supplier in the master table."""
    actual = (
        lead_times(purchase_orders, "supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_received"),
            F.min("lead_days").alias("min_lead_days"),
            F.avg("lead_days").alias("mean_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
        )
    )
    promised = suppliers.select("supplier_id", "promised_lead_time_days")
    return promised.join(actual, "supplier_id", "left").fillna(0, ["n_received"])


def _with_open_interval(
    orders: DataFrame, start_date: Column, period: Period
) -> DataFrame:
    """Add the interval from ``start_date`` to the day before receipt, clipped to the period. Drop empty intervals."""
    bounds = {
        "day": F.greatest(start_date, F.lit(period.start)),
        "last_day": F.least(F.date_sub("received_date", 1), F.lit(period.end)),
    }
    return orders.withColumns(bounds).filter(F.col("day") <= F.col("last_day"))


def open_po_aging(purchase_orders: DataFrame, period: Period) -> DataFrame:
    """Count open orders per supplier at each month end in the period, bucketed by days overdue."""
    orders = placed_orders(purchase_orders, "supplier_id", "promised_date")
    days_past_due = F.datediff("as_of_date", "promised_date")
    return (
        explode_month_ends(
            _with_open_interval(orders, F.col("order_date"), period), "as_of_date"
        )
        .groupBy("as_of_date", "supplier_id")
        .agg(
            F.count("*").alias("n_open"),
            F.sum("ordered_qty").alias("open_qty"),
            F.count_if(days_past_due.between(1, 7)).alias("n_overdue_1_7"),
            F.count_if(days_past_due.between(8, 30)).alias("n_overdue_8_30"),
            F.count_if(days_past_due > 30).alias("n_overdue_over_30"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def overdue_days(purchase_orders: DataFrame, period: Period) -> DataFrame:
    """Aggregate orders due but not yet received by position and ``day``, and identify the most recently due order."""
    orders = placed_orders(purchase_orders, "supplier_id", "promised_date").dropna(
        subset=["promised_date"]
    )
    latest_due_first = F.struct(-F.unix_date("promised_date"), "po_id", "supplier_id")
    return (
        explode_days(
            _with_open_interval(
                orders, F.greatest("order_date", "promised_date"), period
            ),
            "overdue_on",
        )
        .groupBy(*POSITION_KEYS, F.col("overdue_on").alias("day"))
        .agg(
            F.count("*").alias("n_overdue"),
            F.sum("ordered_qty").alias("overdue_qty"),
            F.min(latest_due_first).alias("latest"),
        )
        .select(
            *POSITION_KEYS,
            "day",
            "n_overdue",
            "overdue_qty",
            "latest.po_id",
            "latest.supplier_id",
        )
    )
