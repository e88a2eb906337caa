"""Test planning queries that have no SQL equivalent against per-destination brute-force solutions."""

from collections import Counter, defaultdict
from itertools import accumulate

from nearstock.jobs.reports import stock_transfer_plan
from nearstock.plans.planning import queries
from tests import brute_force
from tests.compare import assert_rows_equal, run_duckdb_query


def test_centre_cover_plan_matches_greedy_set_cover(spark, location):
    demand_sql = """
        SELECT d.sku, list(f.fc) FILTER (f.eligible), d.units
        FROM demand_by_destination d LEFT JOIN placement_feasibility f ON f.sku = d.sku AND f.pincode = d.pincode
        WHERE d.units > 0 GROUP BY d.sku, d.pincode, d.units"""
    demands_by_sku = defaultdict(list)
    for sku, centres, units in run_duckdb_query(
        location, demand_sql, "demand_by_destination", "placement_feasibility"
    ):
        demands_by_sku[sku].append((centres or [], units))
    expected = []
    for sku, demands in demands_by_sku.items():
        selections, total_units = brute_force.greedy_set_cover(demands), sum(
            units for _, units in demands
        )
        for rank, (selection, covered) in enumerate(
            zip(selections, accumulate(gain for _, gain in selections)), start=1
        ):
            expected.append((sku, rank, *selection, covered, covered / total_units))
    assert expected
    assert_rows_equal(queries.centre_cover_plan(spark, location), expected)


def test_recoverable_units_match_min_cut(spark, location):
    centres = dict(
        run_duckdb_query(
            location,
            "SELECT pincode, list(fc) FROM service_edges GROUP BY ALL",
            "service_edges",
        )
    )
    national_demand = defaultdict(lambda: defaultdict(int))
    spare_stock = defaultdict(lambda: defaultdict(int))
    sales_sql = "SELECT sku, date_serial, pincode, fc, units - regional_units, regional_units FROM week_sales"
    for sku, day, pincode, fc, national_units, regional_units in run_duckdb_query(
        location, sales_sql, "week_sales"
    ):
        national_demand[sku, day][pincode] += national_units or 0
        spare_stock[sku, day][fc] -= regional_units or 0
    for sku, day, fc, stock in run_duckdb_query(
        location, "SELECT sku, date_serial, fc, stock FROM inventory"
    ):
        spare_stock[sku, day][fc] += stock or 0
    expected = []
    for key, demand_by_pincode in national_demand.items():
        demands = [
            (centres.get(pincode, []), units)
            for pincode, units in demand_by_pincode.items()
            if units > 0
        ]
        supplies = {fc: units for fc, units in spare_stock[key].items() if units > 0}
        if demands:
            expected.append(
                (
                    *key,
                    sum(units for _, units in demands),
                    brute_force.min_cut(demands, supplies),
                )
            )
    assert any(
        0 < recoverable < total_demand for _, _, total_demand, recoverable in expected
    )
    assert_rows_equal(queries.recoverable_units(spark, location), expected)


def test_transfer_plan_maximises_coverage_and_minimises_units_moved(
    spark, location, tmp_path
):
    demand_sql = """
        SELECT d.sku, list(f.fc) FILTER (f.eligible), d.national_units
        FROM demand_by_destination d LEFT JOIN placement_feasibility f ON f.sku = d.sku AND f.pincode = d.pincode
        WHERE d.national_units > 0 GROUP BY d.sku, d.pincode, d.national_units"""
    stock_sql = """
        SELECT sku, fc, sum(units) FROM (SELECT sku, fc, stock AS units FROM inventory WHERE date_serial = 42889
                                         UNION ALL SELECT sku, fc, -regional_units FROM week_sales)
        WHERE fc IS NOT NULL GROUP BY ALL HAVING sum(units) > 0"""
    demands_by_sku = defaultdict(list)
    supplies_by_sku = defaultdict(Counter)
    for sku, centres, units in run_duckdb_query(
        location, demand_sql, "demand_by_destination", "placement_feasibility"
    ):
        demands_by_sku[sku].append((centres or [], units))
    for sku, fc, units in run_duckdb_query(location, stock_sql, "week_sales"):
        supplies_by_sku[sku][fc] = units

    plans = stock_transfer_plan(spark, location, output=str(tmp_path)).collect()
    assert sorted(plan.sku for plan in plans) == sorted(demands_by_sku)
    for (
        sku,
        demand_units,
        spare_units,
        covered_before,
        covered_after,
        moved_units,
        moves,
    ) in plans:
        demands, supplies = demands_by_sku[sku], supplies_by_sku[sku]
        assert (demand_units, spare_units) == (
            sum(units for _, units in demands),
            supplies.total(),
        )
        assert covered_before == brute_force.min_cut(demands, supplies)
        assert covered_after == min(
            spare_units, sum(units for centres, units in demands if centres)
        )
        assert (
            moved_units
            == covered_after - covered_before
            == sum(move.units for move in moves)
        )
        assert len({move[:2] for move in moves}) == len(moves)
        for source_fc, target_fc, units in moves:
            assert source_fc != target_fc and 0 < units <= supplies[source_fc]
            supplies.update({source_fc: -units, target_fc: units})
        assert covered_after == brute_force.min_cut(demands, +supplies)
    published_df = spark.read.csv(str(tmp_path / "stock_transfers"), header=True)
    assert published_df.count() == sum(len(plan.moves) for plan in plans) > 0
