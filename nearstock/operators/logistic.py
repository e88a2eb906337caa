"""Unpenalised univariate logistic regression, fitted separately for each group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    percentile_approx,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearstock.operators.joins import join_null_safe
from nearstock.session import checkpoint_dataframe

MAX_ITERATIONS = 200
TOLERANCE = 1e-10


def fit_logistic_curves(
    df: DataFrame, keys: Sequence[str], event: str, x: str
) -> DataFrame:
    """Fit the log-odds of boolean ``event`` per group, returning ``points``, ``events``, ``intercept`` and ``slope``.

    The coefficients are null where a threshold on ``x`` separates events from non-events, since the
    likelihood then has no maximum. Rows are pre-aggregated by distinct ``x``, which does not affect the fit.
    """
    counts_df = (
        df.dropna(subset=[event, x])
        .groupBy(*keys, col(x).cast("double").alias("x"))
        .agg(count("*").alias("points"), count_if(event).alias("events"))
    )
    return fit_logistic_from_counts(checkpoint_dataframe(counts_df), keys)


def fit_logistic_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the same model as :func:`fit_logistic_curves` from pre-aggregated ``x``, ``points`` and ``events``.

    Each Newton step sums six terms per group across the cluster, so a group may be of any size. The
    sums are collected to the driver, which scales to a few hundred thousand groups.
    """
    event_x = when(col("events") > 0, col("x"))
    non_event_x = when(col("events") < col("points"), col("x"))
    summary_aggs = [
        F.sum("points").alias("all_points"),
        F.sum("events").alias("all_events"),
        (
            (F.max(event_x) > F.min(non_event_x))
            & (F.max(non_event_x) > F.min(event_x))
        ).alias("overlapping"),
    ]
    scaling_aggs = [
        percentile_approx("x", 0.5, 100).alias("middle"),
        (F.max("x") - F.min("x")).alias("span"),
    ]
    groups = counts_df.groupBy(*keys).agg(*summary_aggs, *scaling_aggs).collect()
    result_schema = StructType.fromDDL(
        "points bigint, events bigint, intercept double, slope double"
    )
    return _create_arrow_dataframe(
        counts_df, keys, _fit_distributed(counts_df, keys, groups), result_schema
    )


def _create_arrow_dataframe(
    counts_df: DataFrame,
    keys: Sequence[str],
    rows: Sequence[tuple],
    value_schema: StructType,
) -> DataFrame:
    """Create a DataFrame with the key columns followed by ``value_schema``, using Arrow to avoid Python tasks."""
    schema = StructType([*counts_df.select(*keys).schema, *value_schema])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return counts_df.sparkSession.createDataFrame(table, schema)


def _maximise_likelihood(
    evaluate_likelihood: Callable[[np.ndarray], np.ndarray], num_groups: int
) -> np.ndarray:
    """Run Newton's method for several groups at once, halving any step that lowers the likelihood.

    ``evaluate_likelihood`` maps a (num_groups, 2) array of coefficients to a (num_groups, 6) array: the
    log-likelihood, its two gradient components and the three distinct entries of its negated Hessian.
    Callers centre x on its median and scale by its range, so that an outlier cannot stall convergence.
    """
    coefficients = np.zeros((num_groups, 2))
    step = np.zeros((num_groups, 2))
    best_likelihood = np.full(num_groups, -np.inf)
    for _ in range(MAX_ITERATIONS):
        log_likelihood, g0, g1, h00, h01, h11 = evaluate_likelihood(
            coefficients + step
        ).T
        determinant = h00 * h11 - h01 * h01
        accepted = (log_likelihood >= best_likelihood * (1 + TOLERANCE)) & (
            determinant > 0
        )
        coefficients[accepted] += step[accepted]
        best_likelihood[accepted] = log_likelihood[accepted]
        step /= 2
        step[accepted] = (
            np.column_stack([h11 * g0 - h01 * g1, h00 * g1 - h01 * g0])[accepted]
            / determinant[accepted, None]
        )
        if np.all(np.abs(step) <= TOLERANCE * (1 + np.abs(coefficients))):
            return coefficients + step
    raise ArithmeticError(
        f"The logistic fit did not converge in {MAX_ITERATIONS} steps"
    )


def _broadcast_group_parameters(
    counts_df: DataFrame,
    keys: Sequence[str],
    groups: Sequence[Row],
    coefficients: np.ndarray,
) -> DataFrame:
    """Return a broadcast DataFrame with each group's scaling parameters and current coefficients."""
    parameter_schema = StructType.fromDDL(
        "group int, middle double, span double, level double, slope double"
    )
    rows = [
        (
            *(group[key] for key in keys),
            group_index,
            group.middle,
            group.span,
            *coefficients[group_index].tolist(),
        )
        for group_index, group in enumerate(groups)
    ]
    return broadcast(_create_arrow_dataframe(counts_df, keys, rows, parameter_schema))


def _fit_distributed(
    counts_df: DataFrame, keys: Sequence[str], groups: Sequence[Row]
) -> list[tuple]:
    solvable_groups = [group for group in groups if group.overlapping]
    points = col("points")
    events = col("events")
    scaled_x = (col("x") - col("middle")) / col("span")
    log_odds = col("level") + col("slope") * scaled_x
    log_p_event, log_p_non_event = (
        least(logit, lit(0.0)) - log1p(exp(-F.abs(logit)))
        for logit in (log_odds, -log_odds)
    )
    log_likelihood = events * log_p_event + (points - events) * log_p_non_event
    residual = events * exp(log_p_non_event) - (points - events) * exp(log_p_event)
    weight = points * exp(log_p_event + log_p_non_event)
    terms = [
        log_likelihood,
        residual,
        residual * scaled_x,
        weight,
        weight * scaled_x,
        weight * scaled_x * scaled_x,
    ]

    def evaluate_likelihood(coefficients: np.ndarray) -> np.ndarray:
        joined_df = join_null_safe(
            counts_df,
            _broadcast_group_parameters(counts_df, keys, solvable_groups, coefficients),
            keys,
            "inner",
        )
        return np.array(
            sorted(joined_df.groupBy("group").agg(*map(F.sum, terms)).collect())
        )[:, 1:]

    solutions = (
        _maximise_likelihood(evaluate_likelihood, len(solvable_groups)).tolist()
        if solvable_groups
        else []
    )
    group_coefficients = {
        group: (intercept - slope * group.middle / group.span, slope / group.span)
        for group, (intercept, slope) in zip(solvable_groups, solutions)
    }
    return [
        (
            *(group[key] for key in keys),
            group.all_points,
            group.all_events,
            *group_coefficients.get(group, (None, None)),
        )
        for group in groups
    ]
