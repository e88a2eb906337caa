"""Find the eligible centres for each product and destination, and the structural loss when there are none.

Three gates can block a product from a centre: tax rules, and the u2s and vendor sourcing matrices.
Data stays at (sku, pincode) grain. Each destination's centres are stored as a small array and each
product's blocked centres as a map, which avoids shuffling the much larger (sku, pincode, fc) table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_divide,
    when,
)

from nearstock.functions.aggregates import min_struct
from nearstock.functions.columns import all_equal
from nearstock.operators.joins import join_dimension, merge_join
from nearstock.plans.common import unit_total_aggregates
from nearstock.plans.waterfall.policy import (
    ALLOWED,
    SOURCING_KEYS,
    centre_columns,
    sourcing_flag_arrays,
    tax_flag_arrays,
)
from nearstock.sources.schemas import PRODUCT_LABELS

# A centre is blocked by its first failing gate in this order. Across centres, the loss is attributed to the last such gate.
GATES = ("tax", "u2s", "vendor")
FORBIDDEN = 0.0
NO_GATE = "none"

STRUCTURAL_CAUSES = ("serviceability", *GATES)
STRUCTURAL_BUCKETS = tuple(f"{cause}_loss" for cause in STRUCTURAL_CAUSES)


def demand_by_destination(sales: DataFrame) -> DataFrame:
    """Sum total, regional and national units per (sku, pincode). National units are the loss to attribute.

    This limits downstream skew: even the best-selling product has at most one row per destination.
    """
    return sales.groupBy("sku", "pincode").agg(*unit_total_aggregates())


def label_variants(sales: DataFrame) -> DataFrame:
    """Return the distinct label combinations of each sold sku, partitioned by sku.

    Aggregating strings forces a sort in Spark, so sales rows are first deduplicated with a hash aggregate.
    """
    return sales.select("sku", *PRODUCT_LABELS).distinct().repartition("sku")


def product_labels(variants: DataFrame) -> DataFrame:
    """Reduce label variants to one row per sku, with ``labels`` for reports and ``sourcing`` for gate lookups."""
    return variants.groupBy("sku").agg(
        min_struct(PRODUCT_LABELS).alias("labels"),
        min_struct(SOURCING_KEYS).alias("sourcing"),
    )


def product_gates(labels: DataFrame, policy: DataFrame) -> DataFrame:
    """Add ``barred``, a map from centre to its three gate flags, for centres where any flag is not 1."""
    with_sourcing_flags = join_dimension(
        labels.select("sku", "labels", "sourcing.brand", "sourcing.vertical"),
        sourcing_flag_arrays(policy),
        SOURCING_KEYS,
        null_safe=True,
    )

    def build_entry(fc: Column, index: Column) -> Column:
        flags = [
            coalesce(get(f"{gate}_flag", index), lit(ALLOWED)).alias(gate)
            for gate in GATES
        ]
        return struct(fc.alias("fc"), struct(*flags).alias("flags"))

    entries = transform(lit(centre_columns(policy)), build_entry)
    blocked_entries = F.filter(
        entries,
        lambda entry: ~all_equal([entry.flags[gate] for gate in GATES], ALLOWED),
    )
    return merge_join(with_sourcing_flags, tax_flag_arrays(policy), on="sku").select(
        "sku",
        "labels",
        *SOURCING_KEYS,
        map_from_entries(blocked_entries).alias("barred"),
    )


def _first_blocking_gate(flags: Column) -> Column:
    """Return the 1-based position of the first gate whose flag is not 1 if that flag is 0; otherwise return 0."""
    position = lit(0)
    for index, gate in reversed(list(enumerate(GATES, start=1))):
        position = (
            when(flags[gate] == ALLOWED, position)
            .when(flags[gate] == FORBIDDEN, index)
            .otherwise(0)
        )
    return position


def with_eligible_centres(
    demand: DataFrame, destinations: DataFrame, gates: DataFrame
) -> DataFrame:
    """Join ``gates`` to each (sku, pincode) and add ``open_centres``, with a ``reason`` when no centre is eligible.

    The reason is ``serviceability``, a gate name, or ``none`` for flags that are neither 0 nor 1.
    Serviceability is unknown for a pincode missing from the service map, so its centres and reason are null.
    """
    joined = merge_join(
        join_dimension(demand, destinations.select("pincode", "centres"), "pincode"),
        gates,
        on="sku",
    )
    blocking_gate_index = array_max(
        transform("centres", lambda fc: _first_blocking_gate(col("barred")[fc]))
    )
    reason = when(array_size("centres") == 0, "serviceability").when(
        array_size("open_centres") == 0,
        get(lit([NO_GATE, *GATES]), blocking_gate_index),
    )
    eligible_centres = array_except("centres", map_keys("barred"))
    return joined.withColumn("open_centres", eligible_centres).withColumn(
        "reason", reason
    )


def with_gate_flags(placements: DataFrame) -> DataFrame:
    """Explode to one row per serving centre ``fc``, adding the three gate flags and ``eligible``."""
    flags = col("barred")[col("fc")]
    return placements.withColumn("fc", explode("centres")).withColumns(
        {
            **{f"{gate}_flag": coalesce(flags[gate], lit(ALLOWED)) for gate in GATES},
            "eligible": flags.isNull(),
        }
    )


def placement_feasibility(placements: DataFrame) -> DataFrame:
    """Return the gate flags and eligibility of every centre serving each sold (sku, pincode)."""
    return with_gate_flags(placements).select(
        "sku",
        "pincode",
        "fc",
        *SOURCING_KEYS,
        "tax_flag",
        "vendor_flag",
        "u2s_flag",
        "eligible",
    )


def blocked_pairs(placements: DataFrame) -> DataFrame:
    """Filter to (sku, pincode) pairs that have serving centres but no eligible centre."""
    return placements.filter(
        (array_size("centres") > 0) & (array_size("open_centres") == 0)
    )


def blocking_reason(placements: DataFrame) -> DataFrame:
    """Return the gate responsible for each blocked (sku, pincode)."""
    return blocked_pairs(placements).select(
        "sku",
        "pincode",
        "reason",
        array_size("centres").cast("bigint").alias("centre_count"),
    )


def structural_buckets() -> dict[str, Column]:
    """Build expressions that assign all of a row's national units to the bucket matching its ``reason``."""
    reason = col("reason")
    units = col("national_units")
    return {
        f"{cause}_loss": when(reason == cause, units).otherwise(0)
        for cause in STRUCTURAL_CAUSES
    }


def structural_losses(placements: DataFrame) -> DataFrame:
    """Return the losses of (sku, pincode) pairs that cannot be served regionally regardless of stock."""
    return (
        placements.filter(array_size("open_centres") == 0)
        .withColumns(structural_buckets())
        .select("sku", "pincode", "national_units", *STRUCTURAL_BUCKETS)
    )


def allocate_national_units(
    placements: DataFrame, keep_unplaced: bool = False
) -> DataFrame:
    """Split national units per (sku, pincode) equally across eligible centres, including those with no shipments.

    With ``keep_unplaced``, a pair with no eligible centre is retained as one row with a null ``fc``.
    """
    centre_count = array_size("open_centres").cast("bigint")
    allocation_cols = {
        "centre_count": centre_count,
        "share": try_divide(lit(1), centre_count),
        "allocated_units": try_divide("national_units", centre_count),
    }
    explode_fn = explode_outer if keep_unplaced else explode
    return placements.withColumns(allocation_cols).withColumn(
        "fc", explode_fn("open_centres")
    )
