"""Loss analysis pipeline for one reporting week of warehouse data."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from nearstock.config import LossRules
from nearstock.functions.aggregates import totals
from nearstock.functions.columns import is_non_empty
from nearstock.operators.joins import flag_distinct_keys, merge_join
from nearstock.operators.reshape import union_by_name
from nearstock.plans.common import (
    filter_created_since,
    with_raised_date_and_quantity,
    week_sales,
)
from nearstock.plans.waterfall import (
    attribution,
    caps,
    depth,
    network,
    placement,
    policy,
    replenishment,
)
from nearstock.plans.week import ReportingWeek
from nearstock.sources.checks import InputError
from nearstock.sources.schemas import PRODUCT_LABELS, TABLES
from nearstock.sources.warehouse import Warehouse

# The rules each stage depends on, directly or transitively. Analyses with the same values for them can reuse the stage.
STAGE_RULES = {
    "demand": (),
    "label_variants": (),
    "gates": (),
    "lead_times": ("default_lead_days",),
    "slow_sellers": ("depth_ceiling", "depth_dropped_statuses"),
    "profiles": (
        "default_lead_days",
        "overdue_days",
        "snapshot_weeks",
        "purchases_since",
    ),
}


@dataclass(frozen=True)
class LossAnalysis:
    """The waterfall stages as lazy DataFrames, each built on first access.

    ``order_items`` holds purchase orders extracted from the operational database. If omitted, raised
    quantities come from the warehouse's copy. ``weekly_sales`` is a separate export of the week's sales;
    if provided, daily sales are used only to compute what surplus stock could have covered.
    """

    warehouse: Warehouse
    week: ReportingWeek
    rules: LossRules = LossRules()
    order_items: DataFrame | None = None
    weekly_sales: DataFrame | None = None

    def with_stage(self, stage: str, df: DataFrame) -> LossAnalysis:
        """Return a copy that uses ``df``, such as a materialised result, for subsequent reads of the named stage."""
        analysis = copy(self)
        vars(analysis)[stage] = df
        return analysis

    def check_inputs(self) -> None:
        """Raise ``InputError`` if a table or a column that the waterfall reads is missing."""

        def get_columns_except(table: str, *excluded: str) -> list[str]:
            return [name for name in TABLES[table].names if name not in excluded]

        required_columns = {
            "sales_day": get_columns_except("sales_day", "loaded_at"),
            "inventory": get_columns_except("inventory", "loaded_at"),
            "recommendation": get_columns_except("recommendation"),
            "policy_sheet": get_columns_except("policy_sheet"),
            "po_fact": get_columns_except(
                "po_fact", "po_line_id", "po_id", "updated_date_key"
            ),
            "product_dim": get_columns_except("product_dim", "cms_vertical"),
            "seller_dim": get_columns_except("seller_dim"),
            "geo_dim": ["pincode", "geo_zone"],
            "offer_fact": [
                "sku",
                "date_key",
                "offer_flag",
                "is_first_party",
                "gross_units",
            ],
            "fulfilment_unit": [
                "unit_id",
                "product_key",
                "seller_key",
                "reserve_date_key",
                "unit_status",
            ],
        }
        self.warehouse.require(
            {
                name: required_columns[name]
                for name in required_columns
                if name not in self.warehouse.replaced
            }
        )
        if not network.slot_columns(self.warehouse.schema("geo_dim").names):
            raise InputError("The service map has no local or zonal slot")
        if not policy.centre_columns(self.sheets):
            raise InputError("The planning sheets have no column for a centre")

    @cached_property
    def sales(self) -> DataFrame:
        """The week's sales rows with a non-empty sku."""
        if self.weekly_sales is None:
            return week_sales(self.warehouse["sales_day"], self.week)
        return self.weekly_sales.filter(is_non_empty("sku"))

    @cached_property
    def label_variants(self) -> DataFrame:
        """The distinct product labels for each sku in the week's sales."""
        return placement.label_variants(self.sales)

    @cached_property
    def sheets(self) -> DataFrame:
        """The union of the seven planning sheets."""
        return self.warehouse["policy_sheet"]

    @cached_property
    def po_lines(self) -> DataFrame:
        """The purchase-order lines created since ``rules.purchases_since``."""
        return filter_created_since(
            self.warehouse["po_fact"], self.rules.purchases_since
        )

    @cached_property
    def destinations(self) -> DataFrame:
        """One row per pincode with its zone and serving centres."""
        return network.destinations(self.warehouse["geo_dim"])

    @cached_property
    def demand(self) -> DataFrame:
        """One row per (sku, pincode) with its total, regional and national units."""
        return placement.demand_by_destination(self.sales)

    @cached_property
    def gates(self) -> DataFrame:
        """One row per sold sku with its labels and the centres that are ineligible to stock it."""
        return placement.product_gates(
            placement.product_labels(self.label_variants), self.sheets
        )

    @cached_property
    def placed(self) -> DataFrame:
        """Demand with its eligible centres, or the reason no centre was eligible."""
        return placement.with_eligible_centres(
            self.demand, self.destinations, self.gates
        )

    @cached_property
    def lead_times(self) -> DataFrame:
        """One row per sku with its planned lead time at each centre."""
        return policy.product_lead_times(
            self.sheets, self.label_variants, self.rules.default_lead_days
        )

    def _for_the_week(self, *sources: DataFrame) -> DataFrame:
        return replenishment.filter_by_lead_time(
            union_by_name(*sources), self.lead_times, self.rules.default_lead_days
        )

    @cached_property
    def _lead_day_range(self) -> tuple[float, float]:
        return policy.lead_day_range(self.sheets, self.rules.default_lead_days)

    @cached_property
    def _recommended(self) -> DataFrame:
        snapshots = replenishment.filter_recent_snapshots(
            self.warehouse["recommendation"], self.week, self.rules.snapshot_weeks
        )
        return replenishment.recommended_by_week(snapshots, self.week)

    @cached_property
    def _raised(self) -> DataFrame:
        po_items = self.order_items
        if po_items is None:
            po_items = with_raised_date_and_quantity(
                replenishment.filter_raised_in_lead_time_range(
                    self.po_lines, self.week, *self._lead_day_range
                )
            )
        return replenishment.raised_by_week(po_items, self.week)

    def _due(self, po_lines: DataFrame) -> DataFrame:
        candidate_lines = replenishment.filter_due_in_lead_time_range(
            po_lines, self.week, self.rules.overdue_days, *self._lead_day_range
        )
        return self._for_the_week(
            replenishment.issued_by_day(
                candidate_lines, self.week, self.rules.overdue_days
            )
        )

    @cached_property
    def forecast(self) -> DataFrame:
        """One row per (sku, fc) with the recommendation used to stock it for the week."""
        return replenishment.horizon_forecast(
            self._for_the_week(self._recommended), self.week
        )

    @cached_property
    def adherence(self) -> DataFrame:
        """One row per (sku, fc) with a quantity recommended or raised one lead time earlier."""
        return replenishment.po_adherence(
            self._for_the_week(self._recommended, self._raised), self.week
        )

    @cached_property
    def unrecommended(self) -> DataFrame:
        """The (sku, fc) pairs ordered one lead time earlier with no recommendation for that week in a snapshot of any age."""
        recommended = replenishment.recommended_by_week(
            self.warehouse["recommendation"], self.week
        )
        adherence = replenishment.po_adherence(
            self._for_the_week(recommended, self._raised), self.week
        )
        return adherence.filter(isnull("qty_recommended") & (col("qty_raised") > 0))

    @cached_property
    def due_lines(self) -> DataFrame:
        """Ordered and received quantities that were due by the end of the week."""
        return self._due(self.po_lines)

    @cached_property
    def centre_days(self) -> DataFrame:
        """One row per (sku, fc, day) with sales and the units that surplus stock could have covered."""
        return caps.centre_days(
            *self.warehouse.tables("sales_day", "inventory"), self.week
        )

    @cached_property
    def promotions(self) -> DataFrame:
        """One row per sku sold on offer."""
        return caps.promotion_units(self.warehouse["offer_fact"], self.week)

    @cached_property
    def sales_depth(self) -> DataFrame:
        """The listings that sold fewer units than ``rules.depth_ceiling``."""
        tables = self.warehouse.tables("fulfilment_unit", "product_dim", "seller_dim")
        return depth.trailing_sales_depth(*tables, self.week, self.rules)

    @cached_property
    def low_depth(self) -> DataFrame:
        """The listings in :attr:`sales_depth` that are also below their category's minimum depth."""
        return depth.low_depth_products(self.sales_depth, self.sheets)

    @cached_property
    def slow_sellers(self) -> DataFrame:
        """The distinct skus in :attr:`low_depth`, with a ``low_depth`` flag."""
        return flag_distinct_keys(self.low_depth, "sku", "low_depth")

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per sold sku with its placement restrictions and all its caps, so that demand is joined only once."""
        undelivered = self._due(replenishment.filter_unsettled_lines(self.po_lines))
        supply = union_by_name(
            self._for_the_week(self._recommended, self._raised), undelivered
        )
        shipments = self.centre_days
        if self.weekly_sales is not None:
            shipments = union_by_name(
                shipments.drop("units"),
                self.sales.groupBy("sku", "fc").agg(*totals("units")),
            )
        centre_caps = caps.centre_caps(shipments, supply)
        return merge_join(
            self.gates,
            centre_caps,
            self.promotions,
            policy.excluded_products(self.sheets),
            on="sku",
        )

    @cached_property
    def capped(self) -> DataFrame:
        """One row per eligible (sku, pincode, fc), with its allocated units and caps."""
        return caps.with_centre_caps(
            placement.allocate_national_units(
                placement.with_eligible_centres(
                    self.demand, self.destinations, self.profiles
                )
            )
        )

    @cached_property
    def attributed(self) -> DataFrame:
        """:attr:`capped` with the units attributed to each operational cause."""
        return attribution.attribute_losses(self.capped, self.rules.cause_order)

    def waterfall(self, labels: Sequence[str] = PRODUCT_LABELS) -> DataFrame:
        """Return the twelve loss buckets and the residual per (sku, pincode), with the given product labels.

        The buckets and residual sum to the row's national units whenever those are non-negative.
        """
        products = merge_join(self.profiles, self.slow_sellers, on="sku")
        demand_with_centres = placement.with_eligible_centres(
            self.demand, self.destinations, products
        )
        capped = caps.with_centre_caps(
            placement.allocate_national_units(demand_with_centres, keep_unplaced=True)
        )
        attributed = attribution.attribute_losses(capped, self.rules.cause_order)
        losses = attribution.apply_low_depth_override(
            attribution.combine_losses(attributed, labels)
        )
        return attribution.with_residual(losses).select(
            "sku", "pincode", *labels, "units", *attribution.MEASURES
        )


def build_loss_analysis(
    spark: SparkSession, location: str, as_of: date, rules: LossRules = LossRules()
) -> LossAnalysis:
    """Build the loss analysis for the last week that ended before ``as_of``."""
    return LossAnalysis(Warehouse(spark, location), ReportingWeek.before(as_of), rules)
