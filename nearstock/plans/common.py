"""Row filters, measures and labels shared across plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, when

from nearstock.config import CANCELLATION_STATUSES
from nearstock.functions.aggregates import total, totals
from nearstock.functions.columns import is_non_empty, is_none_of
from nearstock.functions.dates import date_from_key, key_of, week_floor_sunday
from nearstock.operators.joins import join_dimension
from nearstock.plans.week import ReportingWeek

SEGMENT_KEYS = ("bu", "city_tier")


def week_sales(sales: DataFrame, week: ReportingWeek) -> DataFrame:
    """Return the week's sales rows with a non-empty SKU."""
    return sales.filter(week.has_serial() & is_non_empty("sku"))


def national_units() -> Column:
    """Return a sales row's units shipped from outside the region, or null if either count is null."""
    return col("units") - col("regional_units")


def unit_total_aggregates() -> list[Column]:
    """Return aggregate expressions for total, regional and national sales units."""
    return [
        *totals("units", "regional_units"),
        total(national_units()).alias("national_units"),
    ]


def filter_uncancelled(
    fulfilment: DataFrame,
    since: date | None = None,
    dropped: Sequence[str] = CANCELLATION_STATUSES,
) -> DataFrame:
    """Return fulfilment rows with a non-null status not in ``dropped``, optionally reserved on or after ``since``."""
    uncancelled = fulfilment.filter(is_none_of("unit_status", dropped))
    return (
        uncancelled.filter(col("reserve_date_key") >= key_of(since))
        if since
        else uncancelled
    )


def with_week_start(df: DataFrame, date_key: str) -> DataFrame:
    """Add ``week_start``, the Sunday on or before the date key, and drop rows with an invalid key."""
    return df.withColumn(
        "week_start", week_floor_sunday(date_from_key(date_key))
    ).filter(isnotnull("week_start"))


def filter_first_party(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return rows sold by a first-party seller."""
    first_party_sellers = sellers.filter(col("is_first_party") == 1).select(
        "seller_key"
    )
    return join_dimension(df, first_party_sellers, "seller_key", "left_semi")


def with_product_labels(df: DataFrame, products: DataFrame, *labels: str) -> DataFrame:
    """Join product labels on ``product_key``; unmatched rows get nulls."""
    return join_dimension(df, products.select("product_key", *labels), "product_key")


def with_geo_labels(df: DataFrame, geo: DataFrame, *labels: str | Column) -> DataFrame:
    """Join geography labels on ``geo_key``; unmatched rows get nulls."""
    return join_dimension(df, geo.select("geo_key", *labels), "geo_key")


def with_segment(orders: DataFrame, products: DataFrame, geo: DataFrame) -> DataFrame:
    """Add the business unit and city tier used to compare delivery SLAs."""
    return with_geo_labels(
        with_product_labels(orders, products, "bu"), geo, "city_tier"
    )


def with_source_zone(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Add the centre's zone as ``source_zone``, taking the minimum if the service map lists several."""
    zones = geo.groupBy(col("hosted_fc").alias("fc")).agg(
        F.min("geo_zone").alias("source_zone")
    )
    return join_dimension(df, zones, "fc")


def labels_by_sku(products: DataFrame, *labels: str) -> DataFrame:
    """Deduplicate products by SKU, taking the minimum of each label, to prevent join fan-out."""
    return (
        products.filter(isnotnull("sku"))
        .groupBy("sku")
        .agg(*[F.min(label).alias(label) for label in labels])
    )


def filter_created_since(po_lines: DataFrame, since: date) -> DataFrame:
    """Return purchase-order lines whose order was created on or after ``since``."""
    return po_lines.filter(col("created_at") >= lit(since).cast("timestamp_ntz"))


def filter_issued_lines(po_lines: DataFrame) -> DataFrame:
    """Return lines issued to the supplier: approved and still open, or completed."""
    return po_lines.filter(col("line_status").isin("approved", "completed"))


def with_raised_date_and_quantity(po_lines: DataFrame) -> DataFrame:
    """Add each line's order creation date and its quantity net of cancellations."""
    return po_lines.withColumns(
        {
            "created_date": col("created_at").cast("date"),
            "qty_raised": col("qty_ordered") - col("qty_cancelled"),
        }
    )


def days_to_update() -> Column:
    """Return days from a purchase-order line's initiation to its last update, or null if either date key is invalid."""
    return datediff(
        date_from_key("updated_date_key"), date_from_key("initiated_date_key")
    )


def observed_lead_days() -> Column:
    """Return the observed supplier lead time; null unless the line is completed and updated on or after initiation."""
    dates_in_order = col("updated_date_key") >= col("initiated_date_key")
    return when((col("line_status") == "completed") & dates_in_order, days_to_update())


def get_delivered_lines(po_lines: DataFrame) -> DataFrame:
    """Return completed lines that have an observed lead time, added as ``observed_days``."""
    completed = po_lines.filter(col("line_status") == "completed")
    return completed.withColumn("observed_days", observed_lead_days()).filter(
        isnotnull("observed_days")
    )
