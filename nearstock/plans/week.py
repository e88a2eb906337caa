"""The Sunday-to-Saturday reporting week and its lookback dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, dayofweek

from nearstock.config import LossRules
from nearstock.functions.dates import date_to_key, key_of, to_serial_day, week_number

# Length of the sales-depth lookback window, which ends on the last day of the week.
DEPTH_DAYS = 28
# The latest replenishment snapshot that can affect a week's stock is from the preceding Tuesday.
SNAPSHOT_LAG_DAYS = 5


@dataclass(frozen=True, order=True)
class ReportingWeek:
    """A reporting week, identified by its Sunday start date."""

    start: date

    def __post_init__(self) -> None:
        if self.start.isoweekday() != 7:
            raise ValueError(
                f"A week starts on a Sunday, not on {self.start:%A %Y-%m-%d}"
            )

    @classmethod
    def before(cls, as_of: date) -> ReportingWeek:
        """Return the latest week that ended strictly before ``as_of``."""
        return cls(as_of - timedelta(days=as_of.isoweekday() % 7 + 7))

    def shifted(self, weeks: int) -> ReportingWeek:
        """Return this week offset by ``weeks``. Negative values shift it back."""
        return ReportingWeek(self.start + timedelta(weeks=weeks))

    def through(self, end_week: ReportingWeek) -> list[ReportingWeek]:
        """Return all weeks from this one to ``end_week``, inclusive."""
        return [
            self.shifted(offset)
            for offset in range((end_week.start - self.start).days // 7 + 1)
        ]

    @property
    def end(self) -> date:
        """The last day of the week (Saturday)."""
        return self.start + timedelta(days=6)

    @property
    def overdue_start(self) -> date:
        """The earliest due date at which an open order still counts against this week."""
        return self.start - timedelta(days=LossRules.overdue_days)

    @property
    def depth_start(self) -> date:
        """The exclusive lower bound of the sales-depth window."""
        return self.end - timedelta(days=DEPTH_DAYS)

    @property
    def snapshot_anchor(self) -> date:
        """The date of the latest replenishment snapshot that applies to this week."""
        return self.start - timedelta(days=SNAPSHOT_LAG_DAYS)

    def has_serial(self, column: str = "date_serial") -> Column:
        """Return a predicate matching spreadsheet serial dates within this week."""
        return col(column).between(to_serial_day(self.start), to_serial_day(self.end))

    def has_key(self, column: str) -> Column:
        """Return a predicate matching ``yyyyMMdd`` date keys within this week, compared as integers."""
        return col(column).between(key_of(self.start), key_of(self.end))


def reporting_calendar(run_dates_df: DataFrame, as_of_col: str = "as_of") -> DataFrame:
    """Add the :class:`ReportingWeek` date columns to a DataFrame of run dates."""
    week_end = date_sub(as_of_col, dayofweek(as_of_col))
    week_start = date_sub(week_end, 6)
    depth_start = date_sub(week_end, DEPTH_DAYS)
    return run_dates_df.withColumns(
        {
            "week_start": week_start,
            "week_end": week_end,
            "overdue_start": date_sub(week_start, LossRules.overdue_days),
            "depth_start": depth_start,
            "snapshot_anchor": date_sub(week_start, SNAPSHOT_LAG_DAYS),
            "week_num": week_number(week_end),
            "depth_start_key": date_to_key(depth_start),
            "week_end_key": date_to_key(week_end),
        }
    )
