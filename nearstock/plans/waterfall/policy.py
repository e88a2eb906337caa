"""Parse the manually maintained planning sheets and deduplicate them to one row per key.

Unparseable cells are ignored, and duplicate keys resolve to the minimum value. The sheets are
aggregated in wide format, as an array with one element per centre, so each key is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    transform,
    when,
)

from nearstock.functions.columns import first_match, quoted
from nearstock.functions.numbers import cell_number
from nearstock.operators.joins import join_dimension, flag_distinct_keys, merge_join
from nearstock.sources.schemas import SHEET_KEYS

# Gate flag value that allows a centre to stock the product. Missing flags default to this value.
ALLOWED = 1.0

SOURCING_KEYS = ("brand", "vertical")

# Key columns of each sheet.
KEYS_BY_SHEET = {
    "tax": ("sku",),
    "vendor": SOURCING_KEYS,
    "u2s": SOURCING_KEYS,
    "lead_time": ("sku",),
    "exclusion": ("sku",),
    "lead_floor": ("category",),
    "min_depth": ("category",),
}


def centre_columns(policy: DataFrame) -> list[str]:
    """Return the centre columns: all except ``sheet``, ``setting``, the keys and any date columns added on load."""
    non_date_cols = [
        name
        for name, dtype in policy.dtypes
        if not dtype.startswith(("date", "timestamp"))
    ]
    return [
        name for name in non_date_cols if name not in ("sheet", "setting", *SHEET_KEYS)
    ]


def parse_centre_values(policy: DataFrame) -> Column:
    """Return an array with one numeric value per centre, parsing the raw text unless already parsed on load."""
    centres = centre_columns(policy)
    dtypes = dict(policy.dtypes)
    if all(dtypes[centre] == "double" for centre in centres):
        return array(*map(quoted, centres))
    return transform(
        expr(f"array({', '.join(f'string({quoted(centre)})' for centre in centres)})"),
        cell_number,
    )


def filter_sheets(policy: DataFrame, *sheets: str) -> DataFrame:
    """Filter to rows from the given sheets."""
    return policy.filter(col("sheet").isin(*sheets))


def min_centre_values(
    policy: DataFrame, keys: Sequence[str], column_by_sheet: Mapping[str, str]
) -> DataFrame:
    """Aggregate the minimum value per key and centre into one array column for each sheet in ``column_by_sheet``."""
    centres = centre_columns(policy)
    values = parse_centre_values(policy)
    parsed = filter_sheets(policy, *column_by_sheet).select(
        *keys,
        *[
            when(col("sheet") == sheet, values).alias(name)
            for sheet, name in column_by_sheet.items()
        ],
    )

    def elementwise_min(name: str) -> Column:
        min_exprs = ", ".join(f"min({name}[{index}])" for index in range(len(centres)))
        return expr(f"array({min_exprs})").alias(name)

    return parsed.groupBy(*keys).agg(*map(elementwise_min, column_by_sheet.values()))


def explode_by_centre(
    df: DataFrame, centres: Sequence[str], *array_cols: str
) -> DataFrame:
    """Explode per-centre arrays into one row per centre, identified by ``fc``."""
    passthrough_cols = [name for name in df.columns if name not in array_cols]
    return df.select(
        *passthrough_cols,
        inline(arrays_zip(lit(list(centres)).alias("fc"), *array_cols)),
    )


def tax_flag_arrays(policy: DataFrame) -> DataFrame:
    """Return an array of per-centre tax flags for each sku."""
    return min_centre_values(policy, ["sku"], {"tax": "tax_flag"})


def sourcing_flag_arrays(policy: DataFrame) -> DataFrame:
    """Return arrays of per-centre vendor and u2s flags for each (brand, vertical), ignoring category."""
    return min_centre_values(
        policy, SOURCING_KEYS, {"vendor": "vendor_flag", "u2s": "u2s_flag"}
    )


def category_setting(policy: DataFrame, sheet: str, output_col: str) -> DataFrame:
    """Return the sheet's minimum setting per category as ``output_col``."""
    return (
        filter_sheets(policy, sheet)
        .groupBy("category")
        .agg(F.min(cell_number("setting")).alias(output_col))
    )


def excluded_products(policy: DataFrame) -> DataFrame:
    """Return the distinct skus excluded from replenishment, with an ``excluded`` flag."""
    return flag_distinct_keys(filter_sheets(policy, "exclusion"), "sku", "excluded")


def tax_restrictions(policy: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the (sku, fc) pairs of sold products with a non-null tax flag other than 1."""
    sold_sku_flags = merge_join(
        tax_flag_arrays(policy), sales.select("sku").distinct(), on="sku", how="inner"
    )
    return explode_by_centre(sold_sku_flags, centre_columns(policy), "tax_flag").filter(
        col("tax_flag") != ALLOWED
    )


def sourcing_gates(policy: DataFrame) -> DataFrame:
    """Return the vendor and u2s flags for each (brand, vertical, fc)."""
    flag_cols = ["vendor_flag", "u2s_flag"]
    return explode_by_centre(
        sourcing_flag_arrays(policy), centre_columns(policy), *flag_cols
    ).fillna(ALLOWED, flag_cols)


def product_lead_times(
    policy: DataFrame, sales: DataFrame, default_days: float
) -> DataFrame:
    """Build maps from centre to planned lead days and to their source, for each sku in the lead-time sheet.

    An empty cell falls back to ``default_days``. A 0 resolves to the floor of the product's sales
    category, or null if there is no floor. The floor is never applied to any other value.
    """
    sheet_lead_times = min_centre_values(
        policy.filter(isnotnull("sku")), ["sku"], {"lead_time": "cells"}
    )
    categories = sales.groupBy("sku").agg(F.min("category").alias("category"))
    floors = category_setting(policy, "lead_floor", "floor_days")
    centres = lit(centre_columns(policy))

    def resolve_days(cell: Column) -> Column:
        return when(cell == 0, col("floor_days")).otherwise(
            coalesce(cell, lit(default_days))
        )

    def resolve_origin(cell: Column) -> Column:
        return first_match({"default": cell.isNull(), "floor": cell == 0}, "sheet")

    return join_dimension(
        merge_join(sheet_lead_times, categories, on="sku"), floors, "category"
    ).select(
        "sku",
        map_from_arrays(centres, transform("cells", resolve_days)).alias(
            "days_by_centre"
        ),
        map_from_arrays(centres, transform("cells", resolve_origin)).alias(
            "origin_by_centre"
        ),
    )


def lead_day_range(policy: DataFrame, default_days: float) -> tuple[float, float]:
    """Return the minimum and maximum lead days across sheet values, category floors and the default."""
    days = when(col("sheet") == "lead_time", parse_centre_values(policy)).otherwise(
        array(cell_number("setting"))
    )
    exploded = filter_sheets(policy, "lead_time", "lead_floor").select(
        explode(days).alias("days")
    )
    bounds = [
        value
        for value in exploded.agg(F.min("days"), F.max("days")).first()
        if value is not None
    ]
    return min([default_days, *bounds]), max([default_days, *bounds])


def lead_days() -> Column:
    """Look up the planned lead days for a row joined to :func:`product_lead_times`; null if missing."""
    return col("days_by_centre")[col("fc")]


def policy_lead_time(lead_times: DataFrame) -> DataFrame:
    """Explode the planned lead times into one row per (sku, fc)."""
    entries = arrays_zip(
        map_keys("days_by_centre").alias("fc"),
        map_values("days_by_centre").alias("lead_days"),
        map_values("origin_by_centre").alias("origin"),
    )
    return lead_times.select("sku", inline(entries))
