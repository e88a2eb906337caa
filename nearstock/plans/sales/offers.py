"""Sales and returns under promotional offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ln, try_divide, when

from nearstock.functions.aggregates import money_sum, money_total, total
from nearstock.functions.columns import is_non_empty
from nearstock.functions.dates import date_from_key, key_of
from nearstock.operators.fixed_effects import fit_two_way_fixed_effects
from nearstock.operators.windows import ratio_of_sums

REPORT_KEYS = (
    "sku",
    "offer_format",
    "offer_flag",
    "offer_class",
    "month_num",
    "date_key",
    "bu",
    "super_category",
    "category",
    "brand",
)
REPORT_MEASURES = (
    "gross_amount",
    "gross_units",
    "rto_amount",
    "rto_units",
    "rvp_amount",
    "rvp_units",
)


def offer_performance(
    offers: DataFrame, week_num: int, year: int | None = None
) -> DataFrame:
    """Aggregate a week's first-party gross sales, returns to origin and pickups by product, offer type and day.

    The fact table's week numbers have no year, so omitting ``year`` includes that week from every year.
    """
    week_offers = offers.filter(
        (col("is_first_party") == 1) & (col("week_num") == week_num)
    )
    if year is not None:
        week_offers = week_offers.filter(
            col("date_key").between(
                key_of(date(year, 1, 1)), key_of(date(year, 12, 31))
            )
        )
    return week_offers.groupBy(*REPORT_KEYS).agg(
        money_sum("gross_amount").alias("gmv"),
        F.sum("gross_units").alias("units"),
        money_sum("rto_amount").alias("rto_gmv"),
        F.sum("rto_units").alias("rto_units"),
        money_sum("rvp_amount").alias("rvp_gmv"),
        F.sum("rvp_units").alias("rvp_units"),
    )


def offer_active_dates(report: DataFrame, since: date) -> DataFrame:
    """Return the distinct date keys in an offer report on or after ``since``."""
    return report.filter(col("date_key") >= key_of(since)).select("date_key").distinct()


def offer_return_rates(offers: DataFrame) -> DataFrame:
    """Compute net sales and return rate per offer type, with the business unit's no-offer rate as a baseline."""
    offer_flag = col("offer_flag")
    by_offer_type = (
        offers.filter((col("is_first_party") == 1) & offer_flag.isin(0, 1))
        .groupBy("bu", "offer_format", "offer_class", "offer_flag")
        .agg(
            total("gross_units").alias("units"),
            (total("rto_units") + total("rvp_units")).alias("returned_units"),
            (
                money_total("gross_amount")
                - money_total("rto_amount")
                - money_total("rvp_amount")
            ).alias("net_amount"),
        )
    )
    baseline = ratio_of_sums(
        when(offer_flag == 0, col("returned_units")),
        when(offer_flag == 0, col("units")),
        ["bu"],
    )
    return_rates = by_offer_type.withColumns(
        {
            "return_rate": try_divide("returned_units", "units"),
            "baseline_rate": baseline,
        }
    )
    return return_rates.filter(offer_flag == 1).drop("offer_flag")


def offer_uplift(offers: DataFrame) -> DataFrame:
    """Estimate uplift per business unit by regressing each product's log daily order items on the share on offer.

    The model has product and day fixed effects. The uplift is null where they fully explain the offer share.
    """
    offer_flag = col("offer_flag")
    observations = (
        offers.filter(
            (col("is_first_party") == 1) & offer_flag.isin(0, 1) & is_non_empty("sku")
        )
        .filter(date_from_key("date_key").isNotNull())
        .groupBy("bu", "sku", "date_key", "order_item_id")
        .agg(F.max(offer_flag).alias("offer_flag"))
        .groupBy("bu", "sku", "date_key")
        .agg(ln(count("*")).alias("log_items"), avg(offer_flag).alias("offer_share"))
    )
    fits = fit_two_way_fixed_effects(
        observations,
        ["bu"],
        unit="sku",
        period="date_key",
        x="offer_share",
        y="log_items",
    )
    return fits.toDF("bu", "points", "offer_points", "products", "log_uplift")
