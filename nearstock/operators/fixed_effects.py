"""Least-squares panel regression with unit and period fixed effects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    size,
    struct,
    to_json,
)

from nearstock.functions.aggregates import sums
from nearstock.operators.custom import apply_group_table
from nearstock.operators.joins import merge_join
from nearstock.session import register_pickle_by_value, written

# Indices of x and y in the normal equations; negative so that they sort before the periods.
X, Y = -2, -1
# x is collinear with the fixed effects if its residual variance is below this fraction of its within-unit variance.
COLLINEARITY_TOLERANCE = 1e-10


def fit_two_way_fixed_effects(
    df: DataFrame, keys: Sequence[str], unit: str, period: str, x: str, y: str
) -> DataFrame:
    """Return each group's exact ``slope`` of y on x, with counts of ``points``, ``positive`` x values and ``units``.

    ``df`` has one row per unit and period, where the period is a positive integer. Demeaning within each unit
    removes its fixed effect, so the normal equations grow with the number of periods, not units. They are
    summed across the cluster and solved per group. The slope is null if x is collinear with the fixed effects.
    """
    register_pickle_by_value()
    unit_window = Window.partitionBy(*keys, unit)
    demeaned_cols = [
        (col(name) - avg(name).over(unit_window)).alias(alias)
        for name, alias in ((x, "x"), (y, "y"))
    ]
    series_df = written(
        df.select(
            *keys,
            unit,
            x,
            struct(col(period).cast("bigint").alias("period"), *demeaned_cols).alias(
                "point"
            ),
        )
        .groupBy(*keys, unit)
        .agg(
            count_if(col(x) > 0).alias("positive"),
            collect_list("point").alias("series"),
        )
        .withColumn("panel", to_json(struct(*keys))),
        "panel",
    )
    terms = series_df.select("panel", "series").mapInArrow(
        _compute_normal_equation_terms, "panel string, i bigint, j bigint, term double"
    )
    slopes_df = apply_group_table(
        terms.groupBy("panel", "i", "j").agg(*sums("term")),
        ["panel"],
        _solve_normal_equations,
        "slope double",
    )
    counts_df = series_df.groupBy("panel", *keys).agg(
        F.sum(size("series")).alias("points"),
        *sums("positive"),
        count("*").alias("units"),
    )
    return merge_join(counts_df, slopes_df, on="panel").drop("panel")


def _compute_normal_equation_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial sums for the (i, j) entries of its groups' normal equations."""
    for batch in batches:
        panels = batch["panel"].dictionary_encode()
        for panel_index, panel in enumerate(panels.dictionary):
            series = batch["series"].filter(panels.indices.to_numpy() == panel_index)
            period, x, y = map(np.asarray, series.flatten().flatten())
            periods, period_indices = np.unique(period, return_inverse=True)
            incidence = np.zeros((len(series), len(periods)))
            incidence[series.value_parent_indices(), period_indices] = 1
            values = np.stack([x, y])
            period_sums = np.stack(
                list(map(partial(np.bincount, period_indices), values))
            )
            period_block = np.diag(incidence.sum(axis=0)) - incidence.T @ (
                incidence / incidence.sum(axis=1, keepdims=True)
            )
            matrix = np.block(
                [[values @ values.T, period_sums], [period_sums.T, period_block]]
            )
            (i, j), labels = np.nonzero(matrix), np.concatenate([[X, Y], periods])
            yield pa.record_batch(
                {
                    "panel": pa.repeat(panel, len(i)),
                    "i": labels[i],
                    "j": labels[j],
                    "term": matrix[i, j],
                }
            )


def _solve_normal_equations(terms: Mapping[str, Sequence]) -> dict[str, list]:
    labels = np.unique([X, Y, *terms["i"]])
    matrix = np.zeros((len(labels), len(labels)))
    matrix[np.searchsorted(labels, terms["i"]), np.searchsorted(labels, terms["j"])] = (
        terms["term"]
    )
    absorbed = (
        matrix[:2, 2:]
        @ np.linalg.pinv(matrix[2:, 2:], 1e-11, hermitian=True)
        @ matrix[2:, 0]
    )
    variance, covariance = matrix[:2, 0] - absorbed
    return {
        "slope": [
            (
                covariance / variance
                if variance > COLLINEARITY_TOLERANCE * matrix[0, 0] + 1e-20
                else None
            )
        ]
    }
