"""Compare loss attribution between two weeks or two rule scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    try_divide,
)

from nearstock.functions.numbers import without_dust
from nearstock.operators.joins import join_null_safe
from nearstock.plans.waterfall.attribution import BUCKETS

COMPARED_MEASURES = (*BUCKETS, "residual")

# Differences up to this many units are treated as floating-point summation error.
TOLERANCE = 1e-6


def _pack_measures(
    df: DataFrame, output_col: str, *passthrough_cols: str | Column
) -> DataFrame:
    return df.select(*passthrough_cols, array(*COMPARED_MEASURES).alias(output_col))


def _explode_buckets(*array_cols: str) -> Column:
    return inline(arrays_zip(lit(list(COMPARED_MEASURES)).alias("bucket"), *array_cols))


def _zero_negligible_values(**named_exprs: Column) -> list[Column]:
    return [
        without_dust(expr, TOLERANCE).alias(name) for name, expr in named_exprs.items()
    ]


def week_over_week(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two weekly summaries by business unit and bucket, in units and as a percentage of total units.

    A business unit missing from one summary gets 0 units and a null percentage for that week.
    """
    total_units = col("regional_units") + col("national_units")
    before = _pack_measures(previous, "before", "bu", total_units.alias("whole_before"))
    after = _pack_measures(current, "after", "bu", total_units.alias("whole_after"))
    zeros = array_repeat(lit(0.0), len(COMPARED_MEASURES))
    joined = before.join(after, "bu", "full").withColumns(
        {name: coalesce(name, zeros) for name in ("before", "after")}
    )
    units = col("before"), col("after")
    percent = try_divide(100 * units[0], "whole_before"), try_divide(
        100 * units[1], "whole_after"
    )
    return joined.select(
        "bu", "whole_before", "whole_after", _explode_buckets("before", "after")
    ).select(
        "bu",
        "bucket",
        *_zero_negligible_values(
            previous_units=units[0],
            current_units=units[1],
            change_units=units[1] - units[0],
        ),
        *_zero_negligible_values(
            previous_pct=percent[0],
            current_pct=percent[1],
            change_points=percent[1] - percent[0],
        ),
    )


def compare_rule_scenarios(baseline: DataFrame, scenario: DataFrame) -> DataFrame:
    """Compare two waterfalls for the same week by business unit and bucket, counting changed (sku, pincode) pairs."""
    join_keys = ["sku", "pincode"]
    before = col("before")
    after = col("after")
    packed_baseline = _pack_measures(
        baseline.filter(isnotnull("bu")), "before", "bu", *join_keys
    )
    return (
        join_null_safe(
            packed_baseline,
            _pack_measures(scenario, "after", *join_keys).hint("merge"),
            join_keys,
            "inner",
        )
        .select("bu", _explode_buckets("before", "after"))
        .groupBy("bu", "bucket")
        .agg(
            *_zero_negligible_values(
                base_units=F.sum(before),
                scenario_units=F.sum(after),
                change_units=F.sum(after - before),
            ),
            count_if(F.abs(after - before) > TOLERANCE).alias("changed_pairs"),
        )
    )
