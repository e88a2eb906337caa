"""Expressions over a small array of weighted sets, ``array<struct<members array<string>, weight bigint>>``.

Intended for many small, independent problems, one per row, where iterative joins would shuffle at every step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_size,
    array_union,
    arrays_overlap,
    collect_list,
    flatten,
    lit,
    struct,
    transform,
    when,
)

from nearstock.functions.columns import ColumnOrName, as_column

WEIGHTED_SETS_TYPE = "array<struct<members array<string>, weight bigint>>"
COVER_RESULT_TYPE = "array<struct<member string, gain bigint>>"


def weighted_set(members: ColumnOrName, weight: ColumnOrName) -> Column:
    """Build a weighted set as a ``struct<members, weight>``."""
    return struct(
        as_column(members).alias("members"), as_column(weight).alias("weight")
    )


def collect_sets(members: ColumnOrName, weight: ColumnOrName) -> Column:
    """Collect a group's non-empty sets. Callers should sum weights per distinct set first to keep the array small."""
    return collect_list(when(array_size(members) > 0, weighted_set(members, weight)))


def merge_overlapping(sets: ColumnOrName) -> Column:
    """Merge sets that overlap directly or transitively, summing their weights."""

    def union_sets(left: Column, right: Column) -> Column:
        return weighted_set(
            array_union(left.members, right.members), left.weight + right.weight
        )

    def add_set(disjoint_sets: Column, new_set: Column) -> Column:
        def overlaps(existing_set: Column) -> Column:
            return arrays_overlap(existing_set.members, new_set.members)

        merged_set = aggregate(F.filter(disjoint_sets, overlaps), new_set, union_sets)
        return array_append(
            F.filter(disjoint_sets, lambda existing_set: ~overlaps(existing_set)),
            merged_set,
        )

    return aggregate(
        as_column(sets).cast(WEIGHTED_SETS_TYPE),
        array().cast(WEIGHTED_SETS_TYPE),
        add_set,
    )


def greedy_cover(sets: ColumnOrName) -> Column:
    """Greedily select members by marginal gain in covered weight, breaking ties by smallest member.

    A set is covered once any of its members is selected. Returns ``array<struct<member, gain>>`` in selection order.
    """
    sets = as_column(sets).cast(WEIGHTED_SETS_TYPE)

    def get_distinct_members(weighted_sets: Column) -> Column:
        return array_distinct(flatten(weighted_sets.members))

    def select_best_member(uncovered_sets: Column) -> Column:
        def score_member(member: Column) -> Column:
            covered_sets = F.filter(
                uncovered_sets, lambda s: array_contains(s.members, member)
            )
            gain = aggregate(
                covered_sets.weight,
                lit(0).cast("bigint"),
                lambda acc, weight: acc + weight,
            )
            return struct((-gain).alias("minus_gain"), member.alias("member"))

        return array_min(transform(get_distinct_members(uncovered_sets), score_member))

    def build_state(uncovered_sets: Column, picks: Column) -> Column:
        return struct(uncovered_sets.alias("still_open"), picks.alias("picks"))

    def step(state: Column, _: Column) -> Column:
        def apply_pick(pick: Column) -> Column:
            remaining_sets = F.filter(
                state.still_open, lambda s: ~array_contains(s.members, pick.member)
            )
            selection = struct(
                pick.member.alias("member"), (-pick.minus_gain).alias("gain")
            )
            return build_state(remaining_sets, array_append(state.picks, selection))

        return _evaluate_once(select_best_member(state.still_open), apply_pick)

    final_state = aggregate(
        get_distinct_members(sets),
        build_state(sets, array().cast(COVER_RESULT_TYPE)),
        step,
    )
    return F.filter(final_state.picks, lambda pick: pick.gain > 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` without re-evaluating ``value`` at each reference."""
    return transform(array(value), func)[0]
