"""Map destinations to the fulfilment centres that serve them.

The service map is a wide table with a row per destination and a column per slot. A pincode may have several rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_set,
    explode_outer,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from nearstock.functions.columns import quoted
from nearstock.operators.reshape import union_by_name, unpivot_matrix, filter_by_prefix

# Column prefixes of the regional slots, and the non-null placeholders that mark an unused slot.
LOCAL_SLOTS = ("l1", "l2")
ZONAL_SLOTS = ("z1", "z2")
EMPTY_SLOT_VALUES = ("", "0")


def slot_columns(columns: Iterable[str]) -> list[str]:
    """Return all local and zonal slot columns of a service map, matched by prefix."""
    return filter_by_prefix(columns, LOCAL_SLOTS + ZONAL_SLOTS)


def _unpivot_filled_slots(geo: DataFrame) -> DataFrame:
    unpivoted = unpivot_matrix(
        geo.select("pincode", *map(quoted, slot_columns(geo.columns))),
        ["pincode"],
        "slot",
        "fc",
    )
    return unpivoted.filter(~col("fc").isin(*EMPTY_SLOT_VALUES))


def service_edges(geo: DataFrame) -> DataFrame:
    """Return one row per distinct (pincode, slot, fc), with the slot's ``reach`` (local or zonal)."""
    reach = when(
        col("slot").isin(filter_by_prefix(geo.columns, LOCAL_SLOTS)), "local"
    ).otherwise("zonal")
    return _unpivot_filled_slots(geo).distinct().withColumn("reach", reach)


def _centre_aggregates() -> list[Column]:
    """Build aggregates for the sorted, distinct centres as an array and a comma-separated string (null if empty)."""
    centres = sort_array(collect_set("fc"))
    return [
        centres.alias("centres"),
        nullif(array_join(centres, ","), lit("")).alias("serving_centres"),
    ]


def destinations(geo: DataFrame) -> DataFrame:
    """Return one row per pincode, with its ``geo_zone``, ``centres`` and ``serving_centres``."""
    assigned_centres = array_except(
        array(*map(quoted, slot_columns(geo.columns))), lit([*EMPTY_SLOT_VALUES, None])
    )
    exploded = geo.withColumn("fc", explode_outer(assigned_centres))
    return exploded.groupBy("pincode").agg(
        F.min("geo_zone").alias("geo_zone"), *_centre_aggregates()
    )


def pincode_serviceability(geo: DataFrame) -> DataFrame:
    """Return each pincode's serviceability, serving centres and count of slots that are empty in all its rows."""
    empty_slots = len(slot_columns(geo.columns)) - size(collect_set("slot"))
    return (
        union_by_name(geo.select("pincode"), _unpivot_filled_slots(geo))
        .groupBy("pincode")
        .agg(*_centre_aggregates(), empty_slots.alias("empty_slots"))
        .withColumns(
            {"centre_count": size("centres"), "serviceable": size("centres") > 0}
        )
        .select(
            "pincode", "centre_count", "empty_slots", "serviceable", "serving_centres"
        )
    )
