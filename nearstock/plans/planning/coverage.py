"""Regional coverage of product demand by fulfilment centres.

Destinations served by the same centres are interchangeable here, so demand is pre-aggregated per set of
centres. Each product then has a short list, bounded by the service map rather than by its sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from nearstock.functions.aggregates import sums, total
from nearstock.functions.columns import first_match, is_non_empty, row_count_matching
from nearstock.functions.sets import collect_sets, greedy_cover, merge_overlapping
from nearstock.operators.flow import with_max_flow
from nearstock.operators.joins import join_dimension, merge_join
from nearstock.operators.reshape import union_by_name
from nearstock.plans.common import national_units
from nearstock.plans.waterfall.placement import GATES, blocked_pairs, with_gate_flags
from nearstock.plans.waterfall.policy import ALLOWED


def gate_relief_gain(placements: DataFrame) -> DataFrame:
    """Return the national demand that lifting a single gate would unblock, per gate and centre.

    Each row is an independent scenario, so the rows are not additive.
    """
    flag_cols = [f"{gate}_flag" for gate in GATES]
    blocking_gate = first_match(
        {gate: col(flag) != ALLOWED for gate, flag in zip(GATES, flag_cols)}
    )
    return (
        with_gate_flags(blocked_pairs(placements).filter(col("national_units") > 0))
        .filter(row_count_matching(flag_cols, [ALLOWED]) == len(GATES) - 1)
        .groupBy(blocking_gate.alias("gate"), "fc")
        .agg(
            count("*").alias("pairs"),
            count_distinct("sku").alias("products"),
            *sums("national_units"),
        )
    )


def stock_pools(sales: DataFrame, destinations: DataFrame) -> DataFrame:
    """Find each product's connected components of centres that share destinations, labelled by minimum centre ID."""
    pools = (
        join_dimension(
            sales.select("sku", "pincode").distinct(), destinations, "pincode", "inner"
        )
        .repartition("sku")
        .groupBy("sku", "centres")
        .agg(count("*").alias("pincodes"))
        .groupBy("sku")
        .agg(collect_sets("centres", "pincodes").alias("sets"))
        .select("sku", inline(merge_overlapping("sets")))
    )
    return pools.select(
        "sku",
        explode("members").alias("fc"),
        array_min("members").alias("pool"),
        size("members").cast("bigint").alias("pool_centres"),
        col("weight").alias("pool_pincodes"),
    )


def centre_cover_plan(placements: DataFrame) -> DataFrame:
    """Rank each product's allowed centres by greedy set cover, maximising the additional units covered at each step."""
    selected_centres = (
        placements.filter(col("units") > 0)
        .groupBy("sku", "open_centres")
        .agg(*sums("units"))
        .groupBy("sku")
        .agg(
            F.sum("units").alias("demand"),
            collect_sets("open_centres", "units").alias("sets"),
        )
        .select(
            "sku",
            "demand",
            posexplode(greedy_cover("sets")).alias("position", "choice"),
        )
    )
    covered_units = F.sum("choice.gain").over(
        Window.partitionBy("sku").orderBy("position")
    )
    return selected_centres.select(
        "sku",
        (col("position") + 1).alias("pick"),
        col("choice.member").alias("fc"),
        col("choice.gain").alias("gained_units"),
        covered_units.alias("covered_units"),
        (covered_units / col("demand")).alias("covered_share"),
    )


def recoverable_units(
    sales: DataFrame, inventory: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Return the maximum national units that spare stock in serving centres could have met, per product and day.

    Each unit of stock can be used only once, so this is a maximum flow problem from centres to destinations.
    """
    keys = ["sku", "date_serial"]
    demand = (
        sales.groupBy(*keys, "pincode")
        .agg(total(national_units()).alias("need"))
        .filter(col("need") > 0)
    )
    supply = (
        union_by_name(
            inventory.select(*keys, "fc", "stock"),
            sales.select(*keys, "fc", "regional_units"),
        )
        .filter(is_non_empty("sku") & isnotnull("fc"))
        .groupBy(*keys, "fc")
        .agg((total("stock") - total("regional_units")).alias("spare"))
        .filter(col("spare") > 0)
    )
    demand = join_dimension(demand, destinations, "pincode").select(
        *keys, "centres", "need"
    )
    networks = with_max_flow(build_supply_networks(demand, supply, keys))
    return networks.select(
        *keys, "need_units", col("flow.met").alias("recoverable_units")
    )


def build_supply_networks(
    demand: DataFrame, supply: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``need_units``, ``demands`` per set of centres and ``supplies`` per centre for each key with demand.

    ``demand`` has ``centres`` and a positive ``need``; ``supply`` has ``fc`` and a positive ``spare``.
    """
    return (
        union_by_name(demand, supply)
        .repartition(*keys)
        .groupBy(*keys, "centres", "fc")
        .agg(*sums("need", "spare"))
        .groupBy(*keys)
        .agg(
            F.sum("need").alias("need_units"),
            collect_sets("centres", "need").alias("demands"),
            collect_list(when(isnotnull("fc"), struct("fc", "spare"))).alias(
                "supplies"
            ),
        )
        .filter(col("need_units") > 0)
        .withColumns(
            {
                "demands": sort_array("demands"),
                "supplies": map_from_entries(sort_array("supplies")),
            }
        )
    )


def stranded_stock(
    stock: DataFrame, demand: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Find stock at centres that serve none of a product's destinations, for products that ship national units."""
    sku_coverage = (
        join_dimension(demand, destinations, "pincode")
        .select(
            "sku", "national_units", posexplode_outer("centres").alias("position", "fc")
        )
        .groupBy("sku")
        .agg(
            total("national_units", coalesce("position", lit(0)) == 0).alias(
                "national_units"
            ),
            collect_set("fc").alias("useful_centres"),
        )
    )
    return (
        merge_join(
            stock.filter(col("stock") > 0),
            sku_coverage.filter(col("national_units") > 0),
            on="sku",
            how="inner",
        )
        .filter(~array_contains("useful_centres", col("fc")))
        .select("sku", "fc", "stock", "national_units")
    )
