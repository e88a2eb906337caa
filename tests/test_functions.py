"""Boundary-value tests for column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from nearstock.functions import aggregates, columns, dates, numbers
from nearstock.plans.week import ReportingWeek, reporting_calendar
from tests.compare import assert_rows_equal
from tests.warehouses import INVALID_DATE_KEYS


def assert_function_outputs(spark, function, data_type, cases):
    """Assert that ``function`` maps each key of ``cases`` to its value."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert dict(df.select("x", function("x")).collect()) == cases


def test_date_key_conversion_matches_python_dates(spark):
    def parse_date_key(key):
        try:
            return date(key // 10000, key // 100 % 100, key % 100)
        except ValueError:
            return None

    keys = [
        year * 10000 + month_day
        for year in (1900, 2000, 2016, 2017, 9999)
        for month_day in range(1400)
    ]
    cases = {key: parse_date_key(key) for key in keys} | dict.fromkeys(
        [*INVALID_DATE_KEYS, None]
    )
    assert_function_outputs(spark, dates.date_from_key, "int", cases)
    assert_function_outputs(
        spark, dates.date_to_key, "date", {date(2017, 6, 3): 20170603, None: None}
    )


def test_converts_spreadsheet_serials_to_dates(spark):
    cases = {42883: date(2017, 5, 28), 1: date(1899, 12, 31), 2958465: date.max}
    assert_function_outputs(
        spark,
        dates.date_from_serial,
        "bigint",
        {**cases, **dict.fromkeys([0, -1, 2958466, 2**40, None])},
    )


def test_parses_day_month_year_strings(spark):
    valid_cases = dict.fromkeys(
        ["5/3/2017", "05/03/2017", "5/3/2017 10:00", "5/3/20171"], date(2017, 3, 5)
    )
    invalid_cases = dict.fromkeys(
        [
            "31/04/2017",
            "2017-03-05",
            " 5/3/2017",
            "5/3/17",
            "005/3/2017",
            "5/3/0000",
            "",
            None,
        ]
    )
    assert_function_outputs(
        spark, dates.date_from_dmy, "string", {**valid_cases, **invalid_cases}
    )


def test_weeks_start_on_sunday_and_are_numbered_from_january_first(spark):
    sunday = date(2017, 5, 28)
    assert_function_outputs(
        spark,
        dates.week_floor_sunday,
        "date",
        {sunday + timedelta(days): sunday for days in range(7)},
    )
    week_numbers_by_date = {
        date(2017, 1, 1): 1,
        date(2018, 1, 7): 1,
        date(2018, 1, 8): 2,
        date(2016, 12, 31): 53,
    }
    assert_function_outputs(spark, dates.week_number, "date", week_numbers_by_date)
    assert_function_outputs(
        spark,
        dates.ceil_weeks,
        "double",
        {7.0: 1, 7.5: 2, 0.0: 0, -3.0: 0, -7.0: -1, 1e30: None},
    )


def test_reporting_calendar_matches_reporting_week(spark):
    run_dates_df = spark.createDataFrame(
        [(date(2016, 12, 20) + timedelta(days),) for days in range(30)], "as_of date"
    )
    for row in reporting_calendar(run_dates_df).collect():
        week = ReportingWeek.before(row.as_of)
        assert row[1:6] == (
            week.start,
            week.end,
            week.overdue_start,
            week.depth_start,
            week.snapshot_anchor,
        )


def test_saturday_run_reports_previous_week():
    assert ReportingWeek.before(date(2017, 6, 3)).end == date(2017, 5, 27)
    assert ReportingWeek.before(date(2017, 6, 4)).end == date(2017, 6, 3)
    with pytest.raises(ValueError, match="Sunday"):
        ReportingWeek(date(2017, 6, 5))


def test_cell_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", "NA", "NaN", "1e3", "7d", "+1", ".5", "5.", "1\n", "\t1", "١", "1 2", None]
    )
    assert_function_outputs(
        spark,
        numbers.cell_number,
        "string",
        {"1": 1.0, " 0": 0.0, "10.5 ": 10.5, "-3": -3.0, **invalid_cases},
    )


def test_clamping_near_zero_rounding_and_percentages(spark):
    assert_function_outputs(
        spark, numbers.at_least_zero, "double", {-1.5: 0.0, 2.0: 2.0, None: 0.0}
    )
    assert_function_outputs(
        spark, numbers.without_dust, "double", {-1e-12: 0.0, 1e-8: 1e-8, None: None}
    )
    assert_function_outputs(
        spark,
        lambda numerator: numbers.percent_of(numerator, lit(800)),
        "int",
        {1: 0.12, 3: 0.38},
    )
    assert_function_outputs(
        spark,
        lambda denominator: numbers.percent_of(lit(1), denominator),
        "int",
        {0: None},
    )


def test_row_wise_expressions(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, None)], "a int, b int")
    input_columns = ["a", "b"]
    result_df = df.select(
        columns.row_sum(input_columns),
        columns.row_mean(input_columns),
        columns.row_count_matching(input_columns, [1]),
        columns.all_equal(input_columns, 1),
        columns.first_match(
            {"b": col("b") == 1, "sum": col("a") + col("b") > 0}, "neither"
        ),
    )
    assert_rows_equal(
        result_df,
        [
            (2, 1.0, 2, True, "b"),
            (1, 0.5, 1, False, "sum"),
            (None, None, 1, None, "neither"),
        ],
    )


def test_sum_aggregates_differ_only_in_null_handling(spark):
    df = spark.createDataFrame(
        [("some", 5, 1), ("some", None, 3), ("none", None, 0)],
        "key string, x int, w int",
    )
    result_df = df.groupBy("key").agg(
        aggregates.total("x"),
        *aggregates.sums("x"),
        aggregates.strict_sum("x"),
        aggregates.weighted_mean("x", "w"),
    )
    assert_rows_equal(
        result_df, [("some", 5, 5, None, 1.25), ("none", 0, None, None, None)]
    )


def test_min_struct_selects_single_row_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("b", None), ("b", "z"), ("c", "a")], "one string, two string"
    )
    result_df = df.agg(aggregates.min_struct(["one", "two"]).alias("row"))
    assert_rows_equal(result_df.select("row.one", "row.two"), [("b", "z")])
