"""Shared business constants and default reporting periods for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from nearstock.sources.schemas import ORDER_FLAGS

# Fulfilment statuses of a unit that will not ship.
CANCELLATION_STATUSES = (
    "customer_cancelled",
    "seller_cancelled",
    "warehouse_cancellation_requested",
    "procurement_cancellation_requested",
)

# Order status groups: awaiting approval, excluded from sales, and with a known outcome.
PENDING_STATUSES = ("created", "on_hold")
UNSOLD_STATUSES = ("created", "cancelled", "on_hold")
SETTLED_STATUSES = ("delivered", "cancelled", "returned")

# Default fulfilment centre columns for the observed lead-time matrix.
MATRIX_CENTRES = tuple(f"fc{number:02}" for number in range(1, 14))

# Purchase orders created before this date are ignored.
PURCHASES_SINCE = date(2016, 11, 1)

# Default reporting periods. Jobs never derive their reporting period from the system clock.
AS_OF = date(2017, 6, 5)
FULFILMENT_START = date(2017, 3, 26)
OFFER_WEEK = 18
OFFER_CUTOFF = date(2017, 4, 10)
RETURNS_YEAR, RETURNS_MONTH = 2017, 3


@dataclass(frozen=True)
class LossRules:
    """Configurable rules for the weekly loss analysis."""

    # Fallback lead time when the sheet has no value.
    default_lead_days: float = 7.0
    # Sales depth (units in four weeks) at or above which a product is never too slow-moving for regional stock.
    depth_ceiling: int = 30
    # Fulfilment statuses excluded from sales depth.
    depth_dropped_statuses: tuple[str, ...] = CANCELLATION_STATUSES
    # Lookback window for overdue open purchase orders, in days before the start of the week.
    overdue_days: int = 70
    # Number of weekly replenishment snapshots available for lead-time lookback.
    snapshot_weeks: int = 8
    purchases_since: date = PURCHASES_SINCE
    # Priority order for attributing a loss to operational causes.
    cause_order: tuple[str, ...] = (
        "promise",
        "forecast",
        "ndoh",
        "exclusion",
        "adherence",
        "lead_time",
        "promotion",
    )


# Default scenarios compared by the scenario report.
LOSS_SCENARIOS = {
    "supply_first": LossRules(
        cause_order=(
            "lead_time",
            "adherence",
            "promise",
            "forecast",
            "ndoh",
            "exclusion",
            "promotion",
        )
    ),
    "default_lead_14": LossRules(default_lead_days=14.0),
    "overdue_35": LossRules(overdue_days=35),
    "depth_limit_10": LossRules(depth_ceiling=10),
    "depth_without_returns": LossRules(
        depth_dropped_statuses=(*CANCELLATION_STATUSES, "returned")
    ),
}


@dataclass(frozen=True)
class SalesFilters:
    """Filters that select the order rows included in sales reports."""

    # Approval date range: start inclusive, end exclusive.
    start: date = date(2017, 3, 1)
    end: date = date(2017, 9, 1)
    # None selects first-party sellers.
    seller_keys: tuple[int, ...] | None = None
    dropped_category_ids: tuple[int, ...] = (21651, 21726)
    dropped_statuses: tuple[str, ...] = UNSOLD_STATUSES
    # Flag columns that must be 0.
    zero_flags: tuple[str, ...] = ORDER_FLAGS
    # Matched case-insensitively.
    item_type: str = "physical"


# Default filter sets compared by the funnel report.
SALES_FILTER_SETS = {
    "standard": SalesFilters(),
    "custom": SalesFilters(
        date(2017, 4, 1),
        date(2017, 7, 1),
        (1, 2, 3, 4, 5, 31, 32),
        (21651,),
        PENDING_STATUSES,
    ),
}
