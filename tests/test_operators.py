"""Tests for the generic operators, using brute-force reference implementations and skewed input."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, inline, lit, sort_array, spark_partition_id

from nearstock.functions.sets import WEIGHTED_SETS_TYPE, greedy_cover, merge_overlapping
from nearstock.operators import joins, reshape, windows
from nearstock.operators.cascade import UNLIMITED, allocate_with_caps
from nearstock.operators.flow import max_flow, with_max_flow
from nearstock.operators.logistic import fit_logistic_from_counts, fit_logistic_curves
from nearstock.operators.regression import fit_linear_regression
from nearstock.operators.sketches import find_heavy_hitters
from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan


def test_allocation_respects_cap_for_each_cause(spark):
    rows = [
        (10.0, 3.0, 4.0),
        (10.0, -2.0, 0.0),
        (10.0, None, UNLIMITED),
        (-5.0, 3.0, 3.0),
        (None, 3.0, 3.0),
    ]
    df = spark.createDataFrame(rows, "amount double, a double, b double")
    result_df = allocate_with_caps(
        df, "amount", {"first": "a", "second": "b"}, "rest"
    ).select("first", "second", "rest")
    assert_rows_equal(
        result_df,
        [
            (3.0, 4.0, 3.0),
            (-2.0, 0.0, 12.0),
            (0.0, 10.0, 0.0),
            (-5.0, 0.0, 0.0),
            (0.0, 0.0, 0.0),
        ],
    )


def test_allocation_plan_stays_small_with_many_caps(spark):
    result_df = allocate_with_caps(
        spark.range(100, 101),
        "id",
        {f"cause_{index}": lit(2) for index in range(30)},
        "rest",
    )
    assert result_df.first().rest == 40
    assert len(get_physical_plan(result_df)) < 50_000


def test_dimension_is_broadcast_only_within_size_limit(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = spark.range(10_000)
    dimension_df = spark.range(1000).withColumn("label", col("id") * 2)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_dimension(fact_df, dimension_df, "id")
    )
    setting(joins.BROADCAST_LIMIT_SETTING, 1000)
    assert "Broadcast" not in get_physical_plan(
        joins.join_dimension(fact_df, dimension_df, "id")
    )


def test_broadcast_size_check_accounts_for_string_length(spark, setting):
    setting(joins.BROADCAST_LIMIT_SETTING, 100_000)

    def get_join_plan(title_length):
        titles_df = spark.range(1000).selectExpr(
            "id", f"space({title_length}) AS title"
        )
        return get_physical_plan(joins.join_dimension(spark.range(10), titles_df, "id"))

    assert "Broadcast" in get_join_plan(title_length=10)
    assert "Broadcast" not in get_join_plan(title_length=1000)


def test_aqe_splits_skewed_partition_when_joining_aggregated_dimension(spark, setting):
    setting(joins.BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 10_000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    fact_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "id"
    )
    dimension_df = spark.range(5000).groupBy((col("id") % 1000).alias("key")).count()
    result_df = joins.join_dimension(fact_df, dimension_df, "key")
    assert_rows_equal(result_df, [(*row, 5) for row in fact_df.collect()])
    assert "skew=true" in get_physical_plan(result_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key string, x int")
    right_df = spark.createDataFrame([(None, 10), ("a", 30)], "key string, y int")
    assert_rows_equal(
        joins.join_null_safe(left_df, right_df, "key"),
        [(None, 1, 10), ("", 2, None), ("a", 3, 30)],
    )
    assert_rows_equal(
        joins.join_null_safe(left_df, right_df, "key", "left_anti"), [("", 2)]
    )


def test_skew_join_matches_left_join_without_oversized_partitions(spark, setting):
    setting(joins.SKEW_DETECTION_THRESHOLD_SETTING, 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    totals_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS amount")
    result_df = joins.join_skewed_fact(fact_df, totals_df, "key")
    assert len(joins.find_skewed_key_hashes(fact_df, "key")) == 2
    assert_rows_equal(result_df, fact_df.join(totals_df, "key", "left").collect())
    assert (
        max(
            row_count
            for _, row_count in result_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 3000
    )


def test_unpivot_preserves_nulls_and_special_characters_in_column_names(spark):
    mixed_df = spark.createDataFrame(
        [("k", 1, None)], "key string, `a.b` int, `c d` string"
    )
    assert_rows_equal(
        reshape.unpivot_matrix(mixed_df, ["key"], "name", "value"),
        [("k", "a.b", "1"), ("k", "c d", None)],
    )
    numeric_df = spark.createDataFrame(
        [("k", 1, 0.5)], "key string, a bigint, b double"
    )
    assert_rows_equal(
        reshape.unpivot_matrix(numeric_df, ["key"], "name", "value"),
        [("k", "a", 1.0), ("k", "b", 0.5)],
    )


def test_running_totals_handle_multiple_partitions_and_ties(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(row_id, 1 if row_id % 2 else row_id % 37) for row_id in range(2000)]
    result_df = windows.with_running_totals(
        spark.createDataFrame(rows, "id int, x int"), [desc("x"), "id"], "x"
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(x for _, x in rows))
    assert_rows_equal(
        result_df,
        [
            (*row, index + 1, running_totals[index], running_totals[-1])
            for index, row in enumerate(rows)
        ],
    )
    assert "SinglePartition" not in get_physical_plan(result_df)


@pytest.mark.parametrize("width", [1, 4, 63])
def test_rolling_distinct_counts_across_bitmap_word_boundaries(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.choice(["a", None]), rng.randrange(12), rng.randrange(-70, 140))
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [*rows, ("a", None, 500), ("a", 1, None)], "key string, member int, period int"
    )
    window_members = {
        (key, period + offset, member)
        for key, member, period in rows
        for offset in range(width)
    }
    expected = [
        (*window, count)
        for window, count in Counter(row[:2] for row in window_members).items()
    ]
    assert_rows_equal(
        windows.rolling_distinct_count(df, ["key"], "member", "period", width), expected
    )


def test_fits_linear_regression_per_group(spark):
    rows = [
        ("rising", 1, 10),
        ("rising", 2, 20),
        ("rising", 3, 33),
        (None, 5, 4),
        (None, 5, 8),
        ("alone", 2, 7),
    ]
    coefficients_df = fit_linear_regression(
        spark.createDataFrame(rows, "key string, x int, y int"), ["key"], "y", "x"
    )
    assert_rows_equal(
        coefficients_df,
        [("rising", 3, -2.0, 11.5), (None, 2, 6.0, None), ("alone", 1, 7.0, None)],
    )


def test_logistic_curves_maximise_likelihood(spark):
    rng = random.Random(0)
    groups = {
        None: [
            (x, rng.random() < x / 10) for x in [rng.uniform(0, 10) for _ in range(300)]
        ],
        "far from zero": [
            (5000.0 + x, failed)
            for x, failed in [(0, False), (1, True), (2, False), (3, True)]
        ],
        "nearly separated": [(0.0, False)] * 50
        + [(4.9, True), (5.0, False)]
        + [(10.0, True)] * 50,
        "few values": [
            (1.0, True),
            (1.0, False),
            (1.0, False),
            (2.0, True),
            (2.0, False),
        ],
        "wild outlier": [
            (1.0, False),
            (2.0, True),
            (3.0, False),
            (4.0, True),
            (1e12, True),
        ],
        "separated": [(1.0, False), (2.0, False), (3.0, True), (4.0, True)],
        "touching": [(1.0, False), (2.0, False), (2.0, True), (3.0, True)],
        "one outcome": [(1.0, True), (2.0, True)],
    }
    rows = [(key, *point) for key, points in groups.items() for point in points] + [
        ("touching", None, True)
    ]
    df = spark.createDataFrame(rows, "key string, days double, failed boolean")
    curves = fit_logistic_curves(df, ["key"], "failed", "days").collect()
    assert Counter(curve.key for curve in curves) == Counter(list(groups))
    for curve in curves:
        x, failed = zip(*groups[curve.key])
        assert (curve.points, curve.events) == (len(x), sum(failed))
        brute_force.assert_logistic_fit(x, failed, curve.intercept, curve.slope)


def test_logistic_fit_converges_on_nearly_separable_data_with_large_counts(spark):
    billion = 10**9
    counts = [
        ("a", 1.0, billion, 1),
        ("a", 3.0, billion, billion - 1),
        ("a", 9.0, billion, billion),
    ]
    df = spark.sql(
        f"SELECT key, double(x), points, events FROM VALUES {str(counts)[1:-1]} AS (key, x, points, events)"
    )
    *_, intercept, slope = fit_logistic_from_counts(df, ["key"]).first()
    assert (intercept, slope) == pytest.approx(
        (-2 * math.log(billion - 1), math.log(billion - 1)), abs=1e-9
    )


suppliers = st.sampled_from("abcdef")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(suppliers, max_size=3, unique=True), st.integers(0, 12)),
        max_size=10,
    ),
    st.dictionaries(suppliers, st.integers(0, 12)),
)
def test_max_flow_equals_min_cut(demands, supplies):
    assert max_flow(demands, supplies).met == brute_force.min_cut(demands, supplies)


def test_max_flow_skips_python_solver_for_single_supplier_or_demand(spark, monkeypatch):
    monkeypatch.setattr(
        "nearstock.operators.flow.max_flow", lambda demands, supplies: (-1, [], [])
    )
    networks = [
        (1, [(["a"], 4), (["z"], 9), (["a", "b"], 5)], {"a": 6}),
        (2, [(["a", "c"], 7)], {"a": 5, "b": 8, "c": 1}),
        (3, [], {}),
        (4, [(["a"], 4), (["a", "b"], 5)], {"a": 6, "b": 1}),
    ]
    df = spark.createDataFrame(
        networks, f"id int, demands {WEIGHTED_SETS_TYPE}, supplies map<string, bigint>"
    )
    flows_df = with_max_flow(df).select(
        "id", "flow.met", sort_array("flow.left"), "flow.unmet"
    )
    assert_rows_equal(
        flows_df,
        [
            (1, 6, [0], [0, 9, 3]),
            (2, 6, [0, 0, 8], [1]),
            (3, 0, [], []),
            (4, -1, [], []),
        ],
    )


def test_max_flow_reroutes_along_augmenting_path():
    assert (
        max_flow(
            [("ab", 5), ("bc", 5), ("cd", 5), ("a", 5)], dict.fromkeys("abcd", 5)
        ).met
        == 20
    )


def test_overlapping_sets_merge_transitively_when_linking_set_comes_last(spark):
    sets = [
        (list("ab"), 1),
        (list("ef"), 2),
        (list("z"), 4),
        (list("cd"), 8),
        (list("bc"), 16),
        (list("de"), 32),
    ]
    merged_df = spark.createDataFrame([(sets,)], f"sets {WEIGHTED_SETS_TYPE}").select(
        inline(merge_overlapping("sets"))
    )
    assert_rows_equal(
        merged_df.select(sort_array("members"), "weight"),
        [(list("abcdef"), 59), (["z"], 4)],
    )


def test_greedy_cover_on_random_sets_with_many_ties(spark):
    rng = random.Random(0)
    problems = [
        [
            (rng.sample("abcdeF", rng.randint(0, 3)), rng.randint(1, 3))
            for _ in range(size % 9)
        ]
        for size in range(200)
    ]
    df = spark.createDataFrame(
        [(sets,) for sets in problems], f"sets {WEIGHTED_SETS_TYPE}"
    )
    for sets, cover in df.select("sets", greedy_cover("sets")).collect():
        assert cover == brute_force.greedy_set_cover(sets)


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id BETWEEN 500 AND 2000 THEN -2 WHEN id % 250 = 1 THEN -3 ELSE id END"
    df = spark.range(0, 100_000, 1, 7).selectExpr(f"{key_expr} AS key")
    assert_rows_equal(
        find_heavy_hitters(df, ["key"], 0.01),
        [(-1, 1000, 100_000), (-2, 1485, 100_000)],
    )
