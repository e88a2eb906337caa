"""Jobs that compare loss attribution between two published weeks, or across rule scenarios for one week."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nearstock.config import AS_OF, LOSS_SCENARIOS, LossRules
from nearstock.files import join_path
from nearstock.jobs import weekly_loss
from nearstock.operators.reshape import union_by_name
from nearstock.plans.waterfall.analysis import (
    STAGE_RULES,
    LossAnalysis,
    build_loss_analysis,
)
from nearstock.plans.waterfall.comparisons import compare_rule_scenarios, week_over_week
from nearstock.plans.week import ReportingWeek
from nearstock.session import run_in_parallel, new_work_path, written
from nearstock.sinks.reports import read_report, weekly_report_name
from nearstock.sources.checks import require_path

# Stages shared across scenarios. Each group depends on the materialised output of the earlier groups.
SHARED_STAGES = (
    ("demand", "label_variants", "slow_sellers"),
    ("gates", "lead_times"),
    ("profiles",),
)

# Limits the query plan size per job, regardless of the number of scenarios.
PLANS_PER_JOB = 8


def compare_weeks(
    spark: SparkSession, reports: str, previous_week: date, current_week: date
) -> DataFrame:
    """Return the change in each loss cause between the summaries published for two Sundays. Both must exist."""
    summary_paths = [
        join_path(reports, weekly_report_name(weekly_loss.SUMMARY, start))
        for start in (previous_week, current_week)
    ]
    summary_dfs = [
        read_report(spark, require_path(spark, path), weekly_loss.SUMMARY_SCHEMA)
        for path in summary_paths
    ]
    week_columns = lit(previous_week).alias("previous_week"), lit(current_week).alias(
        "current_week"
    )
    return week_over_week(*summary_dfs).select(*week_columns, "*")


def loss_week_over_week(
    spark: SparkSession, location: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Publish the summaries of the last two weeks and compare them."""
    output, run_dates = output or new_work_path(spark, "weekly-loss"), [
        as_of - timedelta(weeks=1),
        as_of,
    ]
    run_in_parallel(
        spark,
        lambda run_date: weekly_loss.loss_by_business_unit(
            spark, location, run_date, output
        ),
        run_dates,
        2,
    )
    return compare_weeks(
        spark, output, *(ReportingWeek.before(run_date).start for run_date in run_dates)
    )


def _union_and_materialise(dfs: Sequence[DataFrame], label: str) -> DataFrame:
    """Union and materialise the DataFrames in batches. Spark runs shared scans and shuffles once per batch."""
    batches = [
        dfs[start : start + PLANS_PER_JOB]
        for start in range(0, len(dfs), PLANS_PER_JOB)
    ]
    return union_by_name(*[written(union_by_name(*batch), label) for batch in batches])


def _materialise_stage(analyses: Sequence[LossAnalysis], stage: str) -> list[DataFrame]:
    """Return ``stage`` for each analysis, materialised once per distinct combination of the rules it depends on."""
    rule_values = [
        [getattr(analysis.rules, name) for name in STAGE_RULES[stage]]
        for analysis in analyses
    ]
    variant_ids = [rule_values.index(values) for values in rule_values]
    variants = {
        variant_id: getattr(analyses[variant_id], stage)
        for variant_id in dict.fromkeys(variant_ids)
    }
    if len(variants) == 1:
        return [written(variants[0], stage)] * len(analyses)
    # Rebalance, or co-partitioned variants would run in the same tasks and their memory usage would add up.
    rebalanced_dfs = [
        df.withColumn("variant", lit(variant_id)).hint("rebalance")
        for variant_id, df in variants.items()
    ]
    materialised_df = _union_and_materialise(rebalanced_dfs, stage)
    return [
        materialised_df.filter(col("variant") == variant_id).drop("variant")
        for variant_id in variant_ids
    ]


def loss_rule_scenarios(
    spark: SparkSession,
    location: str,
    as_of: date = AS_OF,
    scenarios: Mapping[str, LossRules] = LOSS_SCENARIOS,
) -> DataFrame:
    """Return how each rule scenario shifts loss attribution between causes, relative to the weekly job's rules."""
    baseline_analysis = build_loss_analysis(spark, location, as_of)
    baseline_analysis.check_inputs()
    analyses = [
        baseline_analysis,
        *(replace(baseline_analysis, rules=rules) for rules in scenarios.values()),
    ]
    for stages in SHARED_STAGES:
        stage_outputs = run_in_parallel(
            spark, partial(_materialise_stage, analyses), stages, len(stages)
        )
        for stage, stage_dfs in zip(stages, stage_outputs):
            analyses = [
                analysis.with_stage(stage, df)
                for analysis, df in zip(analyses, stage_dfs)
            ]
    baseline_waterfall_df, *scenario_dfs = (
        analysis.waterfall(["bu"]) for analysis in analyses
    )
    baseline_df = written(baseline_waterfall_df, "waterfall")

    def compare_to_baseline(name: str, scenario_df: DataFrame) -> DataFrame:
        return compare_rule_scenarios(baseline_df, scenario_df).select(
            lit(name).alias("scenario"), "*"
        )

    comparison_dfs = list(map(compare_to_baseline, scenarios, scenario_dfs))
    return (
        _union_and_materialise(comparison_dfs, "effects")
        if comparison_dfs
        else compare_to_baseline("", baseline_df).limit(0)
    )
