"""Audit queries that run against a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nearstock.config import AS_OF, FULFILMENT_START
from nearstock.plans.audits import feeds, keys, losses, revenue
from nearstock.plans.waterfall.analysis import build_loss_analysis
from nearstock.sources.warehouse import Warehouse


def lookup_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate keys in the product table, the service map and the planning sheets."""
    return keys.lookup_key_audit(
        *Warehouse(spark, location).tables("product_dim", "geo_dim", "policy_sheet")
    )


def dimension_orphan_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count fact rows that are unlabelled or dropped from reports because a foreign key is null or orphaned."""
    warehouse = Warehouse(spark, location)
    table_names = {name for fk in keys.FOREIGN_KEYS for name in (fk.table, fk.target)}
    return keys.orphan_audit({name: warehouse[name] for name in table_names})


def shipment_revenue_overcount(
    spark: SparkSession, location: str, start: date = FULFILMENT_START
) -> DataFrame:
    """Return shipped items whose revenue is overcounted in the fulfilment report, with the excess amount."""
    tables = Warehouse(spark, location).tables("fulfilment_unit", "order_unit")
    return revenue.shipment_revenue_overcount(*tables, start)


def waterfall_reconciliation(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Check that the week's waterfall reconciles and report what its summary excludes."""
    analysis = build_loss_analysis(spark, location, as_of)
    return losses.waterfall_reconciliation(
        analysis.waterfall(["bu"]), analysis.warehouse["geo_dim"]
    )


def cap_overrun_audit(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Find causes whose attributed units exceed their cap."""
    return losses.cap_overrun_audit(
        build_loss_analysis(spark, location, as_of).attributed
    )


def forecast_coverage_audit(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Count shipped products with a forecast, and those without one by reason."""
    analysis = build_loss_analysis(spark, location, as_of)
    snapshot_weeks = analysis.rules.snapshot_weeks
    return losses.forecast_coverage_audit(
        analysis.sales, analysis.lead_times, analysis.forecast, snapshot_weeks
    )


def shared_cap_losses(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Report how each centre's loss attribution would change if each cap applied only once."""
    analysis = build_loss_analysis(spark, location, as_of)
    return losses.shared_cap_losses(analysis.attributed, analysis.rules.cause_order)


def regional_flag_audit(
    spark: SparkSession, location: str, as_of: date = AS_OF
) -> DataFrame:
    """Report regional classification mismatches between the week's sales export and the service map."""
    analysis = build_loss_analysis(spark, location, as_of)
    return feeds.regional_flag_audit(analysis.sales, analysis.destinations)


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the arrival delay of sales and stock rows, to help decide when to rerun a published week."""
    warehouse = Warehouse(spark, location)
    return feeds.late_arrival_profile(
        {name: warehouse[name] for name in ("sales_day", "inventory")}
    )


def stock_movement_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Report unexplained stock changes between consecutive snapshots."""
    return feeds.stock_movement_reconciliation(
        *Warehouse(spark, location).tables("inventory", "sales_day", "po_fact")
    )
