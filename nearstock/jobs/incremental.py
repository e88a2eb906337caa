"""Incrementally loaded tables.

Each table tracks the names of the loads it has applied, so loading is idempotent and the caller can
replay all loads after an interruption.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit, trunc

from nearstock.files import join_path
from nearstock.functions.aggregates import money_total, total, totals
from nearstock.functions.columns import all_equal
from nearstock.functions.dates import date_from_key
from nearstock.operators.windows import first_per_group
from nearstock.sinks.stored_table import ChangeLog, StoredTable, sum_by_key
from nearstock.sources.schemas import FULFILMENT_UNIT

LoadBatch = tuple[str, DataFrame]

OFFER_KEY = ("date_key", "sku")
OFFER_TOTALS_SCHEMA = "date_key int, sku string, source_rows bigint, units bigint, gmv decimal(38,2), rto_units bigint, rvp_units bigint"


def build_load_between(
    rows: DataFrame, start: date | None, end: date | None
) -> LoadBatch:
    """Build a load from rows with ``loaded_at`` in ``[start, end)``. None leaves that side unbounded."""
    loaded_at = col("loaded_at")
    if start:
        rows = rows.filter(loaded_at >= lit(start).cast("timestamp_ntz"))
    if end:
        rows = rows.filter(loaded_at < lit(end).cast("timestamp_ntz"))
    return f"{start or ''}..{end or ''}", rows


def split_loads_by_cutoff(
    rows: DataFrame, cutoffs: Sequence[date | None]
) -> list[LoadBatch]:
    """Build one load per cutoff, containing the rows loaded since the previous cutoff."""
    return [
        build_load_between(rows, start, end)
        for start, end in zip([None, *cutoffs], cutoffs)
    ]


def get_pending_loads(
    table: StoredTable | ChangeLog, rows: DataFrame, until: date
) -> list[LoadBatch]:
    """Return any pending load from the table's high-water mark to ``until`` (exclusive), avoiding gaps and overlaps."""
    end_dates = [
        load_name.partition("..")[2] for load_name in table.latest_commit().marks
    ]
    start = max(
        (date.fromisoformat(end) if end else date.max for end in end_dates),
        default=None,
    )
    return (
        [build_load_between(rows, start, until)]
        if start is None or start < until
        else []
    )


def latest_status(rows: DataFrame) -> DataFrame:
    """Return the latest row per unit.

    Ties prefer a non-null status other than ``reserved``, then sort by the remaining columns ascending.
    This is a total ordering, so the result is independent of load order and duplicates.
    """
    has_progressed = coalesce(col("unit_status") != "reserved", lit(False))
    tiebreakers = [
        asc_nulls_last(name)
        for name in FULFILMENT_UNIT.names
        if name not in ("unit_id", "loaded_at")
    ]
    return first_per_group(
        rows, ["unit_id"], [desc("loaded_at"), has_progressed.desc(), *tiebreakers]
    )


def fulfilment_status_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the fulfilment status table, with one row per unit."""
    return ChangeLog(
        spark, join_path(output, "fulfilment_status"), FULFILMENT_UNIT, latest_status
    )


def upsert_fulfilment_status(table: ChangeLog, loads: Iterable[LoadBatch]) -> DataFrame:
    """Upsert each load by ``unit_id`` and return the updated table."""
    for load_name, rows in loads:
        table.append(rows.select(*FULFILMENT_UNIT.names), marks={load_name: 0})
    return table.read()


def daily_offer_totals(offers_df: DataFrame) -> DataFrame:
    """Aggregate first-party offer sales by day and SKU."""
    return (
        offers_df.filter(all_equal(["is_first_party", "offer_flag"], 1))
        .groupBy(*OFFER_KEY)
        .agg(
            count("*").alias("source_rows"),
            total("gross_units").alias("units"),
            money_total("gross_amount").alias("gmv"),
            *totals("rto_units", "rvp_units"),
        )
    )


def offer_totals_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the offer totals table, with one row per day and SKU."""
    month = trunc(date_from_key("date_key"), "month")
    return StoredTable(
        spark, join_path(output, "offer_totals"), OFFER_TOTALS_SCHEMA, "month", month
    )


def merge_offer_totals(table: StoredTable, loads: Iterable[LoadBatch]) -> DataFrame:
    """Add each load to the stored totals and return the table. Late-arriving rows update earlier days."""
    for load_name, rows in loads:
        table.merge(
            daily_offer_totals(rows),
            sum_by_key(OFFER_KEY),
            marks={load_name: 0},
            cache=False,
        )
    return table.read()
