"""Sales depth: identify products whose sales volume is too low to stock in every region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    isnotnull,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from nearstock.config import LossRules
from nearstock.functions.dates import SERIAL_ORIGIN, ceil_weeks, date_from_key, key_of
from nearstock.operators.joins import join_dimension
from nearstock.operators.windows import rolling_distinct_count
from nearstock.plans.common import (
    filter_first_party,
    filter_uncancelled,
    with_product_labels,
)
from nearstock.plans.waterfall.policy import category_setting
from nearstock.plans.week import DEPTH_DAYS, ReportingWeek
from nearstock.sources.schemas import PRODUCT_LABELS

LISTING_KEYS = ("sku", *PRODUCT_LABELS, "title")


def trailing_sales_depth(
    fulfilment: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    week: ReportingWeek,
    rules: LossRules,
) -> DataFrame:
    """Return listings with fewer distinct first-party units than the depth ceiling in the four weeks to ``week.end``.

    Titles can be long, so units are grouped by a hash of the labels, which are joined back afterwards.
    """
    reserve_date_key = col("reserve_date_key")
    uncancelled = filter_uncancelled(fulfilment, dropped=rules.depth_dropped_statuses)
    recent = uncancelled.filter(
        (reserve_date_key > key_of(week.depth_start))
        & (reserve_date_key <= key_of(week.end))
    )
    # A listing with all-null labels gets a null hash, so it is grouped with units of unknown products.
    listing_hash = when(
        isnotnull(coalesce(*LISTING_KEYS)),
        unhex(sha2(to_json(array(*LISTING_KEYS)), 256)),
    )
    below_ceiling = (
        join_dimension(
            filter_first_party(recent, sellers),
            products.select("product_key", listing_hash.alias("listing")),
            "product_key",
        )
        .groupBy("listing")
        .agg(
            F.min("product_key").alias("product_key"),
            count_distinct("unit_id").alias("units"),
        )
        .filter(col("units") < rules.depth_ceiling)
    )
    return with_product_labels(below_ceiling, products, *LISTING_KEYS).select(
        *LISTING_KEYS, "units"
    )


def low_depth_products(sales_depth: DataFrame, policy: DataFrame) -> DataFrame:
    """Return listings strictly below their category's ``min_units``, excluding categories with no threshold."""
    thresholds = category_setting(policy, "min_depth", "min_units")
    return join_dimension(
        sales_depth, thresholds, "category", "inner", null_safe=True
    ).filter(col("units") < col("min_units"))


def rolling_sales_depth(
    fulfilment: DataFrame, products: DataFrame, sellers: DataFrame, ceiling: int
) -> DataFrame:
    """Count distinct first-party units per sku over a rolling four-week window ending each Saturday."""
    # Weeks are numbered from the spreadsheet date epoch, which is a Saturday.
    epoch = lit(SERIAL_ORIGIN)
    units = (
        with_product_labels(
            filter_first_party(filter_uncancelled(fulfilment), sellers), products, "sku"
        )
        .filter(isnotnull("sku"))
        .withColumn(
            "week", ceil_weeks(datediff(date_from_key("reserve_date_key"), epoch))
        )
    )
    return rolling_distinct_count(
        units, ["sku"], "unit_id", "week", DEPTH_DAYS // 7
    ).select(
        "sku",
        date_add(epoch, col("week") * 7).alias("week_end"),
        col("members").alias("units"),
        (col("members") < ceiling).alias("shallow"),
    )
