"""Maximum flow from supplies to demands, for one small bipartite network per row."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    flatten,
    least,
    map_entries,
    map_keys,
    map_values,
    size,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nearstock.functions.numbers import array_sum, at_least_zero
from nearstock.session import register_pickle_by_value

FLOW_SCHEMA = "struct<met: bigint, left: array<bigint>, unmet: array<bigint>>"


class Flow(NamedTuple):
    """Total demand met, with the remaining supply per supplier and unmet amount per demand, both in input order."""

    met: int
    left: list[int]
    unmet: list[int]


def max_flow(
    demands: Sequence[tuple[Sequence[str], int]], supplies: Mapping[str, int]
) -> Flow:
    """Compute the exact maximum flow from ``supplies`` to ``demands``, given as (eligible suppliers, amount) pairs.

    Demands are processed in order. When a demand's eligible suppliers are exhausted, earlier allocations are
    rerouted along a shortest augmenting path that ends at a supplier with remaining capacity.
    """
    remaining = dict(supplies)
    eligible = [
        [supplier for supplier in suppliers if supplier in remaining]
        for suppliers, _ in demands
    ]
    allocations: dict[str, dict[int, int]] = {supplier: {} for supplier in remaining}

    def find_augmenting_path(demand_index: int) -> list[tuple[str, int, str | None]]:
        """Return (new supplier, demand index, previous supplier) steps, starting at the supplier with capacity."""
        parents = {
            supplier: (demand_index, None) for supplier in eligible[demand_index]
        }
        queue = deque(parents)
        while queue and remaining[queue[0]] <= 0:
            exhausted_supplier = queue.popleft()
            for served_index, amount in allocations[exhausted_supplier].items():
                for supplier in eligible[served_index] if amount else ():
                    if supplier not in parents:
                        parents[supplier] = (served_index, exhausted_supplier)
                        queue.append(supplier)
        path, supplier = [], queue[0] if queue else None
        while supplier is not None:
            path.append((supplier, *parents[supplier]))
            supplier = parents[supplier][1]
        return path

    unmet = []
    for demand_index, (_, shortfall) in enumerate(demands):
        while shortfall > 0 and (path := find_augmenting_path(demand_index)):
            amount = min(
                shortfall,
                remaining[path[0][0]],
                *(
                    allocations[prev_supplier][served_index]
                    for _, served_index, prev_supplier in path[:-1]
                ),
            )
            for supplier, served_index, prev_supplier in path:
                allocations[supplier][served_index] = (
                    allocations[supplier].get(served_index, 0) + amount
                )
                if prev_supplier is not None:
                    allocations[prev_supplier][served_index] -= amount
            remaining[path[0][0]] -= amount
            shortfall -= amount
        unmet.append(shortfall)
    return Flow(
        sum(supplies.values()) - sum(remaining.values()),
        list(remaining.values()),
        unmet,
    )


def with_max_flow(networks_df: DataFrame) -> DataFrame:
    """Add ``flow``, the :class:`Flow` of each row's ``demands`` (weighted sets) and ``supplies`` (a map to amounts).

    When all reachable demands share the same eligible suppliers, as with a single supplier or a single
    demand, the flow is the smaller of total supply and demand. Only the other networks need the Python UDF.
    """
    register_pickle_by_value()
    demands = col("demands")
    suppliers = map_keys("supplies")
    eligible_suppliers = transform(
        demands.members, lambda members: array_intersect(suppliers, members)
    )
    networks_df = networks_df.withColumn("_reach", eligible_suppliers)
    supplier_sets = array_distinct(
        F.filter("_reach", lambda eligible: size(eligible) > 0)
    )
    active_suppliers = flatten(supplier_sets)

    supply_amounts = transform(
        map_entries("supplies"),
        lambda entry: array_contains(active_suppliers, entry.key).cast("int")
        * entry.value,
    )
    demand_amounts = zip_with(
        "_reach",
        demands.weight,
        lambda eligible, weight: (size(eligible) > 0).cast("int") * weight,
    )

    def subtract_flow(amounts: Column, capacity_col: str) -> Column:
        def compute_remainder(amount: Column, index: Column) -> Column:
            unallocated_flow = at_least_zero(
                col("_met") - array_sum(F.slice(capacity_col, 1, index))
            )
            return amount - least(col(capacity_col)[index], unallocated_flow)

        return transform(amounts, compute_remainder)

    closed_form_flow = struct(
        "_met",
        subtract_flow(map_values("supplies"), "_offered"),
        subtract_flow(demands.weight, "_wanted"),
    )
    closed_form_df = (
        networks_df.where(size(supplier_sets) <= 1)
        .withColumns({"_offered": supply_amounts, "_wanted": demand_amounts})
        .withColumn("_met", least(array_sum("_offered"), array_sum("_wanted")))
        .withColumn("flow", closed_form_flow.cast(FLOW_SCHEMA))
        .drop("_offered", "_wanted", "_met")
    )

    def solve_batch(demand_lists, supply_maps):
        pairs = zip(demand_lists.to_pylist(), supply_maps.to_pylist())
        flows = [
            max_flow(
                [(demand["members"], demand["weight"]) for demand in row_demands],
                dict(row_supplies),
            )
            for row_demands, row_supplies in pairs
        ]
        return pa.array(flows, arrow_type)

    arrow_type = to_arrow_type(StructType.fromDDL(FLOW_SCHEMA))
    udf_solved_df = networks_df.where(size(supplier_sets) > 1).withColumn(
        "flow", arrow_udf(solve_batch, FLOW_SCHEMA)("demands", "supplies")
    )
    return closed_form_df.unionByName(udf_solved_df).drop("_reach")
